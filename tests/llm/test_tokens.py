"""Byte-level BPE against the tiktoken library and by round trips."""

import os

import tiktoken

from bankmart.llm.byte_bpe import SPLIT, ByteBpe, PerfectHash, read_vocabulary

FILE = "byte_bpe_multi_50k.tiktoken"


def test_ids_equal_those_of_tiktoken(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILE)
    tokens = read_vocabulary(path)
    known = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks={x: k for k, x in enumerate(tokens)}, special_tokens={})
    texts = [chr(k) + "a" + chr(k) * 2 + " b" for k in range(1, 0x2100)] + [
        None, "", " ", "a" * 20_000, " " * 3000 + "x", "<|endoftext|> \r\n\n  don't I'LL", "\U0001f600" * 40, "10.000,00 €"]
    bpe = ByteBpe(spark, path)
    frame = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    frame = frame.select("k", "text", bpe.encode(frame.text).alias("ids"))
    for r in frame.select("*", bpe.decode(frame.ids).alias("decoded"), bpe.encode_and_check(frame.text).alias("both")).collect():
        assert r.both.ids == r.ids and r.both.exact
        expected = known.encode_ordinary(r.text or "")
        assert bytes(r.ids) == b"".join(x.to_bytes(4, "little") for x in expected)
        assert bytes(r.decoded) == (r.text or "").encode()


def test_perfect_hash_knows_its_keys_only():
    keys = [f"k{k}".encode() for k in range(5000)]
    table = PerfectHash(keys)
    assert [table.find(x) for x in keys] == list(range(5000)) and sorted(table.slots) == list(range(5000))
    assert table.find(b"other") is None and table.find(b"") is None
