"""Extract the main text of web pages using a conditional random field over their text blocks."""

from tallyloom.llm.extraction.jobs import extract_main_text, train_extractor

__all__ = ["extract_main_text", "train_extractor"]
