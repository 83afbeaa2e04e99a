import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loyalist.llm import bpe_codec
from tests.llm.rows import ODD_TEXTS, folder, words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe_codec.VOCABULARY_FILE)
EXPECTED = Tokenizer.from_file(PATH)
CODEC = bpe_codec.BytePairCodec(bpe_codec.read_vocabulary(PATH), cache_bytes=20_000)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=12), st.sampled_from(["<|endoftext|>", "  ", "\x1c", "\u0085", "'ll", " the"])), max_size=8).map("".join))
def test_ids_equal_the_published_tokenizer(text):
    ids = np.frombuffer(CODEC.encode(text), np.int32).tolist()
    assert ids == EXPECTED.encode(text, add_special_tokens=False).ids


def test_remembered_chunks_stay_within_their_memory():
    known = bpe_codec.KnownIds(lambda chunk: chunk.encode() * 4, 10_000)
    for k in [*range(300), 299, *range(300)]:
        assert known[str(k)] == str(k).encode() * 4
        assert len(known) + len(known.older) <= 10_000 // bpe_codec.ENTRY_BYTES
    assert known["x" * 20_000] == b"x" * 80_000 and "x" * 20_000 not in known


def test_digests_of_odd_and_repeated_rows(spark):
    texts = [*ODD_TEXTS, words(1, 200), words(1, 200)]
    base = folder(spark, documents=list(enumerate(texts)))
    found = {r["doc_id"]: r for r in bpe_codec.token_digests(spark, base).collect()}
    for k, text in enumerate(texts):
        ids = EXPECTED.encode(text or "", add_special_tokens=False).ids
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert found[k][1:] == (len(ids), sha(",".join(map(str, ids))), sha(text or ""))


def test_unknown_ids_fail_and_broken_bytes_are_replaced(spark):
    vocabulary = bpe_codec.read_vocabulary(PATH)
    half = CODEC.byte_ids[0xC3]
    row = spark.createDataFrame([([half],)], "ids array<int>").select(bpe_codec.decode(spark, F.col("ids"), vocabulary)).first()
    assert row[0] == "\ufffd"
    with pytest.raises(Exception, match="not in the vocabulary"):
        spark.createDataFrame([([50_256 + 5],)], "ids array<int>").select(bpe_codec.decode(spark, F.col("ids"), vocabulary)).collect()
