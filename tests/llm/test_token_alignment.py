"""Token alignment against a plain walk over both token sequences. All texts are made up."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import pytest

from inboxlens.llm import jobs, token_alignment as T

SPECIAL = "a text with <|endoftext|> and <s> in it"
ODD = [None, "", " ", "  two  blanks  ", "one", SPECIAL, "tabs\tand\r\nlines\n\n", "a ▁ piece mark", "naïve café 你好 \U0001f600 ok",
       "it's we'll 12345,678", "null\x00 and \x1c \x85 separators", "one", "é decomposed ﬁ ligature", "x" * 500 + " y"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain(files):
    """(links, written groups) of a text, with both tokenizers run over the whole of it."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a_side, b_side = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a_side.encode_special_tokens = True
    a_bytes, b_bytes = T._byte_level(files[0])[1], T._pieces(files[1])[1]

    def of(text):
        if not text:
            return [], ""
        a, b = a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text)
        if not b"".join(a_bytes[i] for i in a) == b"".join(b_bytes[i] for i in b) == (" " + text).encode():
            return [], ""
        links, groups, i, j, a_end, b_end, start = [], [], 0, 0, len(a_bytes[a[0]]), len(b_bytes[b[0]]), (0, 0)
        while True:
            links.append((a[i], b[j]))
            step_a, step_b = a_end <= b_end, b_end <= a_end
            i, j = i + step_a, j + step_b
            if step_a and step_b:
                groups.append(",".join(map(str, a[start[0]:i])) + "|" + ",".join(map(str, b[start[1]:j])))
                start = i, j
                if i == len(a):
                    return links, ";".join(groups)
            a_end += len(a_bytes[a[i]]) if step_a else 0
            b_end += len(b_bytes[b[j]]) if step_b else 0
    return of


def test_job_equals_a_plain_walk(spark, plain, tmp_path):
    chance = random.Random(3)
    words = ["the", "Überzug", "reading", "çoi", "2,000", "--", "it's", "\n", "ﬁn", "  ", "日本"]
    texts = ODD + [" ".join(chance.choices(words, k=chance.randrange(1, 60))) for _ in range(40)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = [plain(t) for t in texts]
    count = collections.Counter(link for links, _ in found for link in links)
    most = collections.Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    got = jobs.run_token_alignment(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    rows = {r["doc_id"]: r for r in got.collect()}
    assert len(rows) == len(texts)
    for i, (links, groups) in enumerate(found):
        parts = [g.split("|") for g in groups.split(";")] if groups else []
        expected = (i, *[sum(p[s].count(",") + 1 for p in parts) for s in (0, 1)], len(parts), len(links),
                    sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links),
                    hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert tuple(rows[i]) == expected, texts[i]


def test_very_long_texts_are_cut_without_effect(spark, files, plain, monkeypatch):
    text = " ".join(random.Random(4).choices(["alpha", "beta-", "(gamma)", "\n", "don't", " ", "Δέλτα"], k=3000))
    for stretch in (50, 1000, 1 << 15):
        monkeypatch.setattr(T, "STRETCH", stretch)
        batch = T._Aligner(*files).align([text, None, text])
        links, groups = plain(text)
        assert batch.column("groups").to_pylist() == [groups, "", groups]
        assert sorted(batch.column("links")[2].as_py()) == sorted(a * T.vocabulary_size(files[1]) + b for a, b in links)


def test_ids_keep_their_name_and_tables_may_be_empty(spark, files):
    rows = spark.createDataFrame([("x", "a b", 1)], "key string, text string, links int")
    got = T.align_tokens(rows, "key", "text", *files)
    assert got.columns == ["key", "n_a", "n_b", "n_groups", "groups", "links"] and got.first()["key"] == "x"
    assert T.align_tokens(rows.limit(0), "key", "text", *files).count() == 0
