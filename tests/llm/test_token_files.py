"""Token files against direct encoding, and random access to their sequences. All texts are made up for the tests."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from terrastat.llm import packing, token_files, tokens
from terrastat.llm.words import slices

PARTS = ["a", "Bc", "it's", "don't", " ", "  ", "\n", "\t", "\r\n", "é", "über", "’", " ", " ", "　", "123",
         "!?", "中文", "\x0b", "\x1c", "\x85", " ", "😀", "'", " 's", "\x00", "word", " word", " other"]


def mixed_texts(seed, n, longest=30):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, longest))) for _ in range(n)]


@pytest.mark.parametrize("kind, file", [("bytes", token_files.byte_vocabulary), ("words", packing.word_vocabulary)])
def test_chunks_give_the_ids_of_whole_texts(kind, file):
    with open(file(), encoding="utf-8") as f:
        encoder = tokens.TextEncoder(f.read(), kind)
    for texts in (mixed_texts(1, 3000), ["x  <|endoftext|> y", "", "plain words"]):
        for lo, hi, data, offsets in slices(pa.array(texts), 10_000):
            ids, first = encoder.encode(data, offsets)
            for k in range(hi - lo):
                whole = encoder.tokenizer.encode(texts[lo + k], add_special_tokens=False).ids
                assert ids[first[k]:first[k + 1]].tolist() == whole


def test_files_hold_every_document_in_order(spark, tmp_path):
    texts = mixed_texts(2, 400) + [None, "", "same", "same", " ".join(mixed_texts(3, 2000))]
    rows = [(i * 7 % 811, t, "x", i) for i, t in enumerate(texts)] + [(5000, "b", "x", 0), (5000, "a", "x", 1), (None, "n", "x", 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string, start int").repartition(3)
    place = str(tmp_path / "files")
    files = token_files.write_token_files(docs, place, token_files.byte_vocabulary(), length=64)
    found = {(r["start"]): tuple(r) for r in token_files.read_documents(files, place).collect()}

    tokenizer, start, stream = Tokenizer.from_file(token_files.byte_vocabulary()), 0, []
    for i, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert found.pop(start) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        stream += ids
    assert not found

    at = 0
    for row in sorted(files.collect()):
        source = token_files.TokenFile(place, row["file"])
        for k in range(-(-row["tokens"] // 64)):
            ids, mask = source.sequence(k)
            assert len(ids) == len(mask) == 64 and not ids.flags.owndata
            assert ids[mask].tolist() == stream[at:at + mask.sum()] and not ids[~mask].any()
            at += int(mask.sum())
    assert at == len(stream)


def test_no_documents_give_no_files(spark, tmp_path):
    place = str(tmp_path / "none")
    files = token_files.write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), place,
                                          token_files.byte_vocabulary())
    assert files.collect() == [] and token_files.read_documents(files, place).collect() == []
