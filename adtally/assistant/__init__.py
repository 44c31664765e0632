"""Batch processing for the query assistant: chat history, natural-language questions and untrusted SQL."""
