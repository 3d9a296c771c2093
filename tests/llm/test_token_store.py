import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strata.llm import id_coder, token_store
from tests.llm.rows import ODD, documents, prose

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.parametrize("n", [0, 1, 63, 64, 65, 2047, 2048, 2049, 10_000])
@pytest.mark.parametrize("spread", [1, 50, 65_536])
def test_ids_survive_coding(n, spread):
    ids = np.random.default_rng(n).integers(0, spread, n)
    data, sizes, sums = id_coder.encode(ids)
    assert (id_coder.decode(data, sizes, sums, n) == ids).all()
    if spread == 1 and n > 1000:
        assert len(data) < n / 20


def test_damage_is_found_and_large_ids_are_refused():
    data, sizes, sums = id_coder.encode(np.arange(3000))
    with pytest.raises(ValueError):
        id_coder.decode(data[:100] + bytes([data[100] ^ 1]) + data[101:], sizes, sums, 3000)
    with pytest.raises(ValueError):
        id_coder.encode(np.array([70_000]))


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(" \n\t\r\x0b\x1c\x85\xa0 ab'sé1.,漢<|endoftext|>"), max_size=40))
def test_pieces_give_the_ids_of_whole_texts(text):
    whole = encoder().tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder().encode([text])[0] == np.array(whole, "<u4").tobytes()


def encoder(made=[]):
    if not made:
        made.append(token_store.PieceEncoder(TOKENIZER))
    return made[0]


def test_table_reads_back_what_was_written(spark, monkeypatch):
    rows = [r for r in ODD if r[0] != 7] + [(i, prose(i, 300)) for i in range(20, 60)] + [(9, "<|endoftext|> a!")]
    got = token_store.store_tokens(documents(spark, rows), TOKENIZER).collect()
    tokenizer, at, want = Tokenizer.from_file(TOKENIZER), 0, []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        want.append((i, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert token_store.store_tokens(documents(spark, rows).limit(0), TOKENIZER).count() == 0
