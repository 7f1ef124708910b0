import hashlib
import re

import numpy as np
import pytest

from termtrends.llm.fill_in_middle import ArrayContainer, BitmapContainer, RoaringSet, RunContainer, rearrange, restored, token_ends
from pyspark.sql import functions as F

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@pytest.mark.parametrize("members,kind", [
    (np.arange(0, 60000, 20), ArrayContainer),
    (np.flatnonzero(np.random.default_rng(1).random(65536) < 0.5), BitmapContainer),
    (np.r_[10:9000, 9100:65536], RunContainer),
])
def test_every_container_selects_its_members(members, kind):
    both = np.concatenate([members, members + (5 << 16)])
    found = RoaringSet(both)
    assert [type(c) for c in found.containers] == [kind, kind] and len(found) == len(both)
    for i in {0, 1, 63, 64, len(members) - 1, len(members), len(both) - 1}:
        assert found.select(i) == both[i]


def test_tokens_end_where_the_pattern_says(words):
    for text in ["", " ", "a", " a  b\t", "é\U0001f600 x y \n", words(3, 30_000)]:
        ends = token_ends(text)
        assert [ends.select(i) for i in range(len(ends))] == [m.end() for m in TOKEN.finditer(text)]


def test_cuts_equal_a_plain_version_and_are_restored(spark, words):
    texts = [words(i, i % 40) + "  \n" * (i % 3) for i in range(300)] + ["a <M> b", "<S", "x <P>", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = rearrange(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    forms = set()
    for row in rows:
        text = texts[row.doc_id] or ""
        tokens = TOKEN.findall(text)
        draws = [int(hashlib.sha256(f"42:{row.doc_id}".encode()).hexdigest()[i:i + 8], 16) for i in (0, 8, 16, 24)]
        first, second = sorted(x % (len(tokens) + 1) for x in draws[:2])
        p, m, s = ("".join(x) for x in (tokens[:first], tokens[first:second], tokens[second:]))
        if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
            expected = ("plain", None, None, text)
        elif draws[3] % 100 < 80:
            expected = ("spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}")
        else:
            expected = ("psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}")
        assert (row.form, row.prefix_chars, row.middle_chars, row.output) == expected
        assert row.back == text and row.n == len(tokens)
        forms.add(row.form)
    assert forms == {"plain", "psm", "spm"}


def test_odd_rows_keep_their_place(spark, odd_docs, no_docs):
    assert rearrange(odd_docs).count() == odd_docs.count()
    assert rearrange(no_docs).count() == 0
