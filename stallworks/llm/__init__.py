"""Preparation of text corpora for training language models: removing
duplicates and leaked test questions, scoring documents, identifying
languages, mixing sources and rendering chats."""
