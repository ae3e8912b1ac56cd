"""Incremental learners on Structured Streaming: k-means centres and logistic weights
updated batch by batch, with the model of every batch committed by batch id."""
