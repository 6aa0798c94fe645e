"""Preparation of training corpora: filters, deduplication, decontamination and mixing."""
