import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from termtrends.llm.byte_bpe import RANK_FILE, SPLIT, Decoder, WordEncoder, decode_ids, encode_texts, read_ranks


@pytest.fixture(scope="module")
def rank_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, RANK_FILE)


def test_ids_match_tiktoken_and_decode_to_the_text(spark, rank_file, odd_docs, tables_dir):
    with open(rank_file, "rb") as lines:
        known = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(lines), special_tokens={})
    letters = random.Random(0)
    texts = ["a" * 1001, "ab" * 700, "  two  spaces  ", "\0 a\0b", "don't   　x \n\n y", "<|endoftext|>", "\U0001f600" * 90, "1234567 89",
             "".join(letters.choice("abcdeéß") for _ in range(3000)), " ", "'s's"]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")) \
        .union(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    found = decode_ids(encode_texts(docs, rank_file), rank_file).collect()
    assert len(found) == docs.count()
    for row in found:
        assert row["ids"] == known.encode_ordinary(bytes(row["decoded"]).decode())
    assert sorted(bytes(row["decoded"]) for row in found) == sorted((row["text"] or "").encode() for row in docs.collect())


def test_forgetting_words_changes_nothing(rank_file):
    with open(rank_file, "rb") as lines:
        ranks = read_ranks(lines)
    texts = [["some words here"], ["other wordings there"], ["some words here"]]
    small, large = WordEncoder(ranks, known_words=1), WordEncoder(ranks)
    assert [list(small.encode(t)) for t in texts] == [list(large.encode(t)) for t in texts]


def test_decoding_reads_nothing_but_the_ids(spark, rank_file):
    with open(rank_file, "rb") as lines:
        ranks = read_ranks(lines)
    tokens = spark.createDataFrame([(1, [ranks[b"Hello"], ranks[b" world"]]), (2, [ranks[b"Hello"], ranks[b" word"]]), (3, []), (4, None), (4, [ranks[b"\xc3"]])],
                                   "doc_id long, ids array<int>")
    assert [bytes(row["decoded"]) for row in decode_ids(tokens, rank_file).collect()] == [b"Hello world", b"Hello word", b"", b"", b"\xc3"]
    with pytest.raises(ValueError):
        Decoder(ranks).decode(pa.array([[0, 50_256]], pa.list_(pa.int32())))


def test_no_rows(no_docs, rank_file):
    assert decode_ids(encode_texts(no_docs, rank_file), rank_file).count() == 0


def test_long_new_words_take_little_memory(rank_file):
    with open(rank_file, "rb") as lines:
        ranks = read_ranks(lines)
    letters = random.Random(1)
    words = ["".join(chr(letters.randrange(0x4E00, 0x9FA5)) for _ in range(60)) for _ in range(6000)]  # made up for the test
    encoder = WordEncoder(ranks)
    encoder.db.execute("set temp_directory = ''")
    encoder.db.execute("set memory_limit = '72MB'")
    encoder.learn(words)
    known = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    assert [np.frombuffer(encoder.known[word], "<i4").tolist() for word in words] == known.encode_ordinary_batch(words, num_threads=1)
