"""Encoding and decoding against the tokenizers library, on texts made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm import bpe


def test_ids_and_texts_equal_the_librarys(spark):
    r = random.Random(3)
    texts = ["a <|endoftext|> B<|STARTOFTEXT|>x<|startoftext|>", "ΑΣ ΑΣ́ İI é  x y\x1cz\x85w", "\n\n  \t", "", " 日本語 12345 it's I'LL", "ab" * 4000, "́ a ̈́b", None]
    texts += ["".join(chr(r.choice([r.randrange(32, 127), r.randrange(160, 0x2000)])) for _ in range(80)) for _ in range(100)]
    texts += [texts[0], " ".join(texts[:6]) * 300]
    vocabulary = bpe.read_vocabulary()
    library = Tokenizer.from_str(vocabulary)
    docs = spark.createDataFrame(list(enumerate(texts)), "ids long, text string")  # a column named as the result
    rows = docs.select("ids", bpe.coded(F.col("text"), vocabulary).alias("coded")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.ids] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.coded.ids, "<u4").tolist() == ids
        assert row.coded.decoded == library.decode(ids, skip_special_tokens=False)


def test_merges_take_the_least_rank_and_the_leftmost_pair():
    merges = {(0, 0): (5, 2), (0, 1): (1, 3), (2, 2): (0, 4), (3, 0): (7, 5)}
    r = random.Random(1)
    for _ in range(300):
        symbols = [r.choice([0, 0, 1]) for _ in range(r.randrange(1, 20))]
        plain = list(symbols)
        while pairs := [(merges[p][0], i) for i, p in enumerate(zip(plain, plain[1:])) if p in merges]:
            i = min(pairs)[1]
            plain[i : i + 2] = [merges[plain[i], plain[i + 1]][1]]
        assert bpe.merged(symbols, merges) == plain


def test_no_rows(spark):
    empty = spark.createDataFrame([], "text string")
    assert empty.select(bpe.coded(F.col("text"), bpe.read_vocabulary())).count() == 0
