"""The word-wise encoder against the tokenizer itself."""

from __future__ import annotations

import os

import tokenizers

from strata.llm.subwords import SubwordEncoder


def test_ids_are_those_of_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    texts = ["two  spaces \n and a line", "a <|endoftext|> b", "x<|endoftext|>y z", "ends in space ", "é  ü", "", None]
    want = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    encoder = SubwordEncoder(path)
    assert [ids.tolist() for ids in encoder.encode(texts)] == want
    assert [ids.tolist() for ids in encoder.encode(texts)] == want  # with all words known
