import os

import numpy as np
from tokenizers import Tokenizer

from termtrends.llm.token_files import VOCABULARY, EliasFano, document_ids, read_documents, read_token_file, write_token_file
from termtrends.session import fresh_dir


def test_boundaries_round_trip():
    rng = np.random.default_rng(0)
    for values in ([0], [7], [1, 1, 1], range(1, 300), np.cumsum(rng.integers(0, 5000, 1000)), np.cumsum(rng.integers(1, 3, 777))):
        coded = EliasFano.encode(np.array(values))
        assert coded.decode().tolist() == list(values)
        assert [coded.select(i) for i in range(len(values))] == list(values)


def test_files_hold_the_ids_in_order(spark, odd_docs, tables_dir, tokenizer_dir):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, VOCABULARY))
    tokenizer.encode_special_tokens = True
    docs = odd_docs.select("doc_id", "text").union(spark.read.parquet(f"{tables_dir}/documents.parquet").where("doc_id > 9").select("doc_id", "text"))
    marks = ["Hello, WORLD. x.,y a., b,. It's, don't. 'tis, \u0130I, e\u0301. A.\u0301 end.", "a,b c,", "No.\x0b5. <|endoftext|>, I'M.", "q.\u00a0r,\u2003s"]
    docs = docs.union(spark.createDataFrame([(i, text) for i, text in enumerate(marks, 10**6)], "doc_id long, text string"))
    path = fresh_dir(spark, "token-file-test")
    write_token_file(docs, path, os.path.join(tokenizer_dir, VOCABULARY))
    blocks = sorted((row.asDict() for row in read_token_file(spark, path).collect()), key=lambda block: block["start"])
    found = [document for block in blocks for document in document_ids(block)]
    ids = [doc_id for doc_id, _, _ in found]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    assert [start for _, start, _ in found] == [0, *np.cumsum([len(x) for _, _, x in found])[:-1].tolist()]
    want = sorted([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1] for row in docs.collect())
    assert sorted(x.tolist() for _, _, x in found) == want


def test_chosen_documents_are_fetched(spark, tokenizer_dir, words):
    path = fresh_dir(spark, "token-file-test")
    docs = spark.createDataFrame([(i, words(i, i % 50)) for i in range(300)] + [(7, "again")], "doc_id long, text string")
    write_token_file(docs, path, os.path.join(tokenizer_dir, VOCABULARY))
    everything = [(doc_id, start, ids.tolist()) for row in read_token_file(spark, path).collect() for doc_id, start, ids in document_ids(row.asDict())]
    for chosen in ([7], [0, 1, 2, 299], [150, 150, 5000], []):
        found = read_documents(spark, path, chosen).collect()
        assert sorted(map(tuple, found)) == sorted(x for x in everything if x[0] in chosen)


def test_no_rows(spark, no_docs, tokenizer_dir):
    path = fresh_dir(spark, "token-file-test")
    write_token_file(no_docs, path, os.path.join(tokenizer_dir, VOCABULARY))
    assert read_token_file(spark, path).count() == 0
