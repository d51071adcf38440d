import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from parcelval.llm.tokens import CachedWordEncoder
from tests.llm.corpus import tokenizer, tokenizer_path

FRAGMENTS = [*" \n\t\r.,'\"!7aZsé×ßà中😀\x00\x1c\x85\xa0\u2003\u3000"]
FRAGMENTS += [" ", "'ll", "the", "<|endoftext|>"]


@pytest.mark.parametrize(
    ("name", "by_word"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_cached_encoder_matches_full_text_tokenization(name, by_word):
    encoder = CachedWordEncoder(
        Path(tokenizer_path(name)).read_text(), np.dtype("<u2"), capacity=900
    )
    assert encoder.cuts_words == by_word
    rng = random.Random(0)
    for batch_size in (0, 1, *[300] * 10):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(25)))
            for _ in range(batch_size)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", "", *texts])[1:])
        expected = [
            tokenizer(name).encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            [],
            *expected,
        ]
