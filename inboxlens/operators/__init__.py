"""DataFrame-in, DataFrame-out operators of the email and customer-value reports."""
