"""Texts encoded word by word have the ids that the tokenizer gives them, whatever was encoded before."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from crashlens.llm import tokens

TEXTS = ["", None, "Plain words, and more.", "été naïve ÜBER straße", "日本語 mixed text", "x1 don't stop... ok", "été again, words", "<|endoftext|> a"]


@pytest.mark.parametrize("remembered", [0, 160_000_000])
def test_ids_do_not_depend_on_remembered_words(monkeypatch, remembered):
    monkeypatch.setattr(tokens, "REMEMBERED", remembered)
    description = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")
    plain, encoder = Tokenizer.from_str(description), tokens.WordEncoder(description)
    for texts in (TEXTS, TEXTS[::-1], TEXTS[3:5], [None], []):
        ids, begin = encoder.encode(pa.array(texts, pa.string()))
        got = [ids[a:b].tolist() for a, b in zip(begin, begin[1:])]
        assert got == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
