"""Text operators compared with plain Python versions on small made-up tables."""

import random
import struct
from collections import Counter, defaultdict

import pytest
import xxhash
from llm.helpers import odd_rows, prose, table
from pyspark.sql import functions as F

from chainlens.llm import line_runs, mixing, queries, winnow


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def hash_of(*values) -> int:
    """What xxhash64 of these columns gives; whole numbers are 64-bit ones."""
    seed = 42
    for v in values:
        data = v if isinstance(v, bytes) else struct.pack("<q", v)
        seed = xxhash.xxh64_intdigest(data, seed)
    return signed(seed)


def without_later_copies(texts, min_words):
    """Tries all runs of lines: a line goes if it is in any but the first copy of one."""
    lines = [[(n, x.strip()) for n, x in enumerate(t.split("\n")) if x.strip()] for t in texts]
    first, cut = {}, defaultdict(set)
    for d, own in enumerate(lines):
        for start in range(len(own)):
            for end in range(start + 1, len(own) + 1):
                run = tuple(x for _, x in own[start:end])
                if sum(len(x.split()) for x in run) >= min_words and first.setdefault(run, (d, start)) != (d, start):
                    cut[d] |= {n for n, _ in own[start:end]}
    return ["\n".join(x for n, x in enumerate(t.split("\n")) if n not in cut[d]) for d, t in enumerate(texts)], cut


def test_line_runs_match_a_search_of_all_runs(spark):
    rng = random.Random(8)
    pool = [prose(300 + k, rng.randint(1, 9)) for k in range(7)]
    texts = ["\n".join(rng.choice([*pool, "", " " + pool[0]]) for _ in range(rng.randint(1, 14))) for _ in range(40)]
    texts += ["\n".join([pool[1], pool[2]] * 8), texts[3], prose(1, 40)]
    want, cut = without_later_copies(texts, 12)
    found = {r["doc_id"]: r for r in line_runs.drop_repeated_lines(table(spark, texts), min_words=12).collect()}
    assert sum(map(len, cut.values())) > 50
    for k, text in enumerate(want):
        assert found[k]["n_removed_lines"] == len(cut[k])
        assert found[k]["text"] == (text if text.strip() or not cut[k] else "")


def plain_winnowing(text):
    """(place, hash) of the least hash of every window, the rightmost of equal ones."""
    words = [hash_of(w) for w in text.encode().split()]
    if not words:
        return []
    runs = [words[k : k + 5] for k in range(max(1, len(words) - 4))]
    hashes = [hash_of(*run) >> 31 for run in runs]
    windows = [range(k, min(k + 16, len(hashes))) for k in range(max(1, len(hashes) - 15))]
    return sorted({min((hashes[i], -i) for i in w) for w in windows}, key=lambda x: -x[1])


def test_fingerprints_of_texts_and_their_edits_match_plain_winnowing(spark):
    texts = [prose(k, n) for k, n in enumerate((1, 4, 5, 19, 20, 21, 60, 200))] + ["", "a b " * 30, prose(6, 60) + " end", "é ü 中 " * 9]
    rows = {r["doc_id"]: r for r in winnow.fingerprint_edits(table(spark, texts)).collect()}
    written = lambda found: " ".join(f"{-i}:{h % (1 << 33):09X}" for h, i in found)

    def alike(a, b):
        a, b = {h for h, _ in a}, {h for h, _ in b}
        return len(a & b) / len(a | b) if a | b else 1.0

    for k, text in enumerate(texts):
        following = texts[(k + 1) % len(texts)]
        half = len(text) // 2
        own, other = plain_winnowing(text), plain_winnowing(text[: len(text) - half] + following[:half])
        assert rows[k]["fingerprint"] == written(own)
        assert rows[k]["edited_fingerprint"] == written(other)
        assert rows[k]["near_edited"] == pytest.approx(alike(own, other))
        assert rows[k]["near_next"] == pytest.approx(alike(own, plain_winnowing(following)))


def test_mix_matches_a_plain_queue(spark):
    docs = [(k, prose(k, 1 + k * 7 % 40), "abc"[k % 7 % 3]) for k in range(90)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    plan = {r["doc_id"]: r for r in mixing.plan_mix(frame).collect()}
    entries = []
    for source in "abc":
        own = [(hash_of(k, hash_of(t.encode()), struct.pack("<i", 7)), k, len(t.split())) for k, t, s in docs if s == source]
        total, target = sum(n for *_, n in own), plan[own[0][1]]["target"]
        for epoch in range(3):
            upto = epoch * total
            for _, k, n in sorted(own):
                upto += n
                entries.append(((upto - n / 2) / target, source, epoch, k, n))
    spent, taken, budget = 0, Counter(), sum(len(t.split()) for _, t, _ in docs)
    for *_, k, n in sorted(entries):
        spent += n
        taken[k] += spent - n / 2 <= budget
    assert {k: r["repeats"] for k, r in plan.items()} == {k: taken[k] for k in plan}


def test_queries_derive_their_columns_from_what_the_operators_return(spark, tmp_path):
    sentence = "Yesterday we walked through the old town for a long time and talked about how quickly life is changing around us all. "
    texts = [sentence, sentence * 2, "too short", None, "a b c d e f g h " * 5, sentence + "###" * 80]
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rules = {r["doc_id"]: r for r in queries.quality_rules(spark, str(tmp_path)).collect()}
    assert [rules[k]["base_failed"] for k in range(6)] == [False, True, True, True, True, False]
    assert [rules[k]["kept"] for k in range(6)] == [True, False, False, False, False, False]
    mix = {r["doc_id"]: r for r in queries.source_mix(spark, str(tmp_path)).collect()}
    assert all(r["taken"] == r["size"] for r in mix.values()) and mix[3]["size"] == 0  # a single source is taken once
    prints = {r["doc_id"]: r["fingerprint"] for r in queries.near_duplicate_documents(spark, str(tmp_path)).collect()}
    assert prints[3] == "0" * 16
    assert prints[2] == f"{xxhash.xxh64_intdigest(b'too short', 42):016x}"


def test_pipeline_stages_take_odd_and_empty_tables(spark, tmp_path):
    import corpus_pipeline

    odd = odd_rows(spark).withColumns({"_language": F.lit("own"), "_confidence": F.lit("own"), "_removed": F.lit("own")})
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd.limit(0), str(tmp_path)).count() == 0, name
        found = stage(spark, odd, str(tmp_path))
        if name == "packing":
            assert found.count() > odd.count()
            continue
        assert found.columns == odd.columns
        assert {tuple(r) for r in found.select("_language", "_confidence", "_removed").collect()} <= {("own",) * 3}, name
