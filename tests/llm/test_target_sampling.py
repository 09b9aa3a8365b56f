"""The weighted sample against plain Python, and the radix sort behind it."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

from pyspark.sql import functions as F

from orderlens.llm.radix_sort import digits_of, with_ranks
from orderlens.llm.target_sampling import BUCKETS, sample_like

_LOWER = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})


def buckets(text: str | None, run_words: int) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))
    runs = [" ".join(words[k:k + n]) for n in range(1, run_words + 1) for k in range(len(words) - n + 1)]
    return [zlib.crc32(run.encode()) % BUCKETS for run in runs]


def expected(docs, target, run_words, least_words, percent):
    corpus, wanted = [0] * BUCKETS, [0] * BUCKETS
    for texts, counts in ((docs, corpus), (target, wanted)):
        for _, text in texts:
            for b in buckets(text, run_words):
                counts[b] += 1
    s, t = sum(corpus) + BUCKETS, sum(wanted) + BUCKETS
    gains = [math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus, wanted)]
    rows, order = [], []
    for name, text in docs:
        found = buckets(text, run_words)
        weight = sum(gains[b] for b in found)
        h = int(hashlib.sha256(f"2024:{'' if name is None else name}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append([name, len(found), weight, score])
        if len(buckets(text, 1)) >= least_words:
            order.append((-score, -1 if name is None else name))
    ranks = {key: k + 1 for k, key in enumerate(sorted(order)[:len(order) * percent // 100])}
    return [(*r, ranks.get((-r[3], -1 if r[0] is None else r[0]))) for r in rows]


def test_sample_equals_plain_python(spark):
    pick = random.Random(5)
    vocabulary = ["Sea", "boat", "wind-mill", "über", "42", "naïve", "the", "of", "ship's", "日本"]
    docs = [(k, " ".join(pick.choices(vocabulary[k % 5:], k=pick.randrange(40)))) for k in range(300)]
    docs += [(1000, None), (1001, ""), (None, "sea " * 30), (1002, "ship " * 50_000), (-7, "boat, " * 25)]
    target = [(0, "the sea, the boat"), (1, None), (2, "sea")]
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id bigint, text string, row int, sampling int")
    goal = spark.createDataFrame(target, "item_id int, text string")
    for run_words in (1, 2):
        found = sample_like(table, goal, run_words=run_words, percent=30).collect()
        rows = sorted(((r.doc_id, *r[-1]) for r in found), key=str)
        assert rows == sorted(expected(docs, target, run_words, 20, 30), key=str)
    assert sample_like(table.limit(0), goal).count() == 0


def test_ranks_of_repeated_and_extreme_keys(spark):
    pick = random.Random(6)
    keys = [pick.choice([None, 0, -1, 7, 2 ** 63 - 1, -2 ** 63 + 1, pick.randrange(10 ** 12)]) for _ in range(2000)]
    rows = spark.createDataFrame([(k, a, k % 3) for k, a in enumerate(keys)], "name int, a bigint, b int")
    ranks = {r.name: r["rank"] for r in with_ranks(rows, "name", [digits_of(F.col("b")), digits_of(F.col("a"))]).collect()}
    in_order = sorted(ranks, key=ranks.get)
    assert sorted(ranks.values()) == list(range(1, 2001))
    sort_key = [(k % 3, -2 ** 63 if keys[k] is None else keys[k]) for k in in_order]
    assert sort_key == sorted(sort_key)
