"""Token ids against the tokenizer file's own library, on made-up and odd texts."""

import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tariffline.llm.token_files import TOKENIZER_FILE, TextEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def test_ids_equal_the_librarys():
    encoder, library = TextEncoder(PATH), Tokenizer.from_file(PATH)
    rng = random.Random(4)
    signs = ["a", "the", "ing", " ", "  ", "\n", "\t", "\r\n", "'s", "'ll", "'S", "é", "é", "中文", "🙂", "12", "½", " ", "　",
             "\x00", "\x85", "…", "!?", "_", "ß", "<|endoftext|>", "x" * 30]
    for _ in range(20_000):
        text = "".join(rng.choices(signs, k=rng.randrange(12)))
        assert np.frombuffer(encoder.encode(text), encoder.type).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_files_with_other_rules_are_refused(tmp_path):
    with pytest.raises(ValueError):
        TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    with open(PATH, encoding="utf-8") as file:
        rules = json.load(file)
    rules["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(rules), encoding="utf-8")
    with pytest.raises(ValueError):
        TextEncoder(str(tmp_path / "spaced.json"))
