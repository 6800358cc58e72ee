"""Ids made piece by piece against those of whole texts (invented strings)."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tickwright.llm.token_ids import TokenIds

PARTS = ["word", " word", "Élan", "été", "naïve", "×÷", "a", " ", "  ", "\n", "\t", "\r\n", " ", " ", "　", "\x85", "​", "\x1c",
         ",", ".", "|", "'s", "'", "!?", "3", "42", "<|endoftext|>", "<|", "|>", "<|startoftext|>", "漢字", "。", "😀", "é", "©", "¨", "à", "ſ",
         "$", "_", "-", "#x", "İ", "é"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(11)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(1, 12))) for _ in range(30_000)]
    letters = "abcdefghijklmnopqrstuvwxyzABCDEÉßéèñçøÅ"
    texts += [rng.choice([" ", "\n", "  "]).join("".join(rng.choices(letters, k=rng.randint(1, 14))) for _ in range(60)) for _ in range(2000)]
    texts += [None, "", " ", "long text, " * 20_000, "x" * 50_000, None]
    whole = Tokenizer.from_file(path)
    want = [e.ids for e in whole.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)]
    column = pa.array(["not read", *texts])[1:]
    for encoder in (TokenIds(path), TokenIds(path, limit=50, slice_bytes=300)):
        got = list(encoder.encode(column if encoder.limit > 50 else column[-3000:]))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == (want if encoder.limit > 50 else want[-3000:])
    assert list(encoder.encode(pa.array([], pa.string()))) == []
