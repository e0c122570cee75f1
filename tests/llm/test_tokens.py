"""The memory of token encoders."""

import os
import time

from propflow.llm import tokens


def test_idle_encoder_forgets_its_words(monkeypatch):
    monkeypatch.setattr(tokens, "IDLE_SECONDS", 0.5)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = tokens.word_encoder(file, 7)
    first = encoder.encode(["some words of a text"])
    assert encoder.words and tokens.word_encoder(file, 7) is encoder
    time.sleep(1.5)
    assert not encoder.words and not encoder.heads and tokens.word_encoder(file, 7) is not encoder
    assert encoder.encode(["some words of a text"]) == first


def test_only_parts_of_joined_pieces_are_remembered():
    encoder = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "two fragments, and\nlines of fragments."
    assert encoder.encode([text]) == [encoder.heads.whole(text)]
    assert "fragments" in encoder.words and not {"fragments,", "fragments.", "and\nlines"} & encoder.words.keys()
