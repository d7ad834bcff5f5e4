import base64
import hashlib
import json
import math
import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from llm.helpers import odd_rows, prose, table
from pyspark.sql import functions as F

from chainlens.llm import backoff, components, language, licenses, line_runs, mixing, packing, quality, simhash, warc, winnow
from chainlens.llm.queries import tokenizer_path


def by_id(df, *cols):
    return {r["doc_id"]: tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]] for r in df.collect()}


def operators():
    return {
        "quality": quality.apply_rules,
        "mixing": mixing.mix,
        "simhash": simhash.near_duplicates,
        "line_runs": line_runs.drop_repeated_lines,
        "backoff": backoff.score_texts,
        "licenses": licenses.scan_licenses,
        "language": lambda d: language.identify(d, declared=F.col("lang"), host=F.col("source")),
        "packing": lambda d: packing.pack(d, tokenizer_path(), length=4096),
        "winnow": winnow.fingerprint_edits,
    }


@pytest.mark.parametrize("name", sorted(operators()))
def test_odd_and_empty_tables(spark, name):
    run, docs = operators()[name], odd_rows(spark)
    assert run(docs.limit(0)).count() == 0
    n = run(docs).count()
    assert n > docs.count() if name == "packing" else n == docs.count() or name == "mixing"


def test_quality_counts_match_a_plain_count(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("abc") for _ in range(n)) for n in (7, 8, 9, 20, 40)] + ["x y\nx y\n\n\nx  y\n$ <b>", None]
    texts.append(prose(1, 8) + " " + prose(2, 5) + "\t" + prose(1, 8))

    def plain(text):
        words = (text or "").encode().split()
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)

    got = by_id(quality.apply_rules(table(spark, texts)), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert got == {k: plain(x) for k, x in enumerate(texts)}


def test_prose_in_languages_without_a_stop_word_list_is_kept(spark):
    russian = "Вчера мы долго гуляли по старому городу и говорили о том, как быстро меняется жизнь вокруг нас. Потом начался дождь."
    polish = "Wczoraj długo spacerowaliśmy po starym mieście, rozmawiając o książkach, podróżach oraz planach na kolejne spokojne lato nad jeziorem, gdzie mieszka babcia."
    english = "Yesterday we walked through the old town for a long time and talked about how quickly life is changing around us all."
    rows = [(russian, "ru"), (polish, "pl"), (polish, None), (english, "en"), (prose(1, 60), "en"), (prose(1, 60), "en-GB"), (english + " the" * 250_000, "en")]
    docs = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "doc_id long, text string, lang string")
    broken = by_id(quality.apply_rules(docs), "broken_rules")
    assert broken == {0: [], 1: [], 2: [], 3: [], 4: ["stop_word_ratio"], 5: ["stop_word_ratio"], 6: []}
    assert quality.apply_rules(docs.drop("lang")).where(F.size("broken_rules") > 0).count() == 0


def test_source_targets_refill_what_caps_leave_over(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 10), (None, 1000)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # Weights 1, 2, 3, 1: b and c stop at 3 x 10, the other 1960 are shared equally.
    assert got == pytest.approx({"a": 980, "b": 30, "c": 30, None: 980})


def test_mix_comes_near_its_targets_and_repeats(spark):
    docs = table(spark, [prose(k, 20) for k in range(150)], "a").unionByName(table(spark, [prose(k, 20) for k in range(900, 950)], "b"))
    plan = mixing.plan_mix(docs)
    rows = plan.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("repeats") * F.col("size")).alias("n")).collect()
    assert all(abs(r["n"] - r["t"]) <= 20 for r in rows) and len(rows) == 2
    assert plan.agg(F.max("repeats")).first()[0] <= 3
    assert sorted(map(str, plan.collect())) == sorted(map(str, mixing.plan_mix(docs.repartition(3)).collect()))


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", "a", "A", "a b c", *[prose(k, 200) for k in range(6)]]
    for k in range(60):
        words = prose(k % 6, 200).split()
        words[rng.randrange(200)] = "changed"
        texts.append(" ".join(words))
    prints = [plain_fingerprint(x) for x in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = by_id(simhash.near_duplicates(table(spark, texts)), "fingerprint", "component_id")
    assert {k: (v[0] % (1 << 64), v[1]) for k, v in got.items()} == {k: (prints[k], group[k]) for k in range(len(texts))}


def test_one_row_of_each_group_of_near_copies_stays(spark):
    def kept(docs):
        return sorted((str(r["doc_id"]), r["text"] or "") for r in simhash.drop_near_duplicates(docs).collect())

    docs = odd_rows(spark)  # ids 0 to 2 have no words, like one null id; 4 and 5 are copies, 4 is there twice
    assert kept(docs) == sorted([("0", ""), ("3", "one"), ("4", prose(1, 60)), ("6", prose(2, 30_000)), ("None", prose(3, 40))])
    assert simhash.drop_near_duplicates(docs).columns == docs.columns
    assert kept(docs.limit(0)) == []


def test_covering_masks_miss_no_pair_and_large_buckets_are_split(monkeypatch):
    rng = random.Random(1)
    masks = simhash.covering_masks(4)
    for _ in range(2000):
        difference = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(m & difference == 0 for m in masks)
    centre = rng.getrandbits(62)
    values = np.array(sorted({centre ^ sum(1 << b for b in rng.sample(range(60), rng.randint(0, 5))) for _ in range(300)}), np.int64)
    whole = simhash._spanning_links(values, 4)
    monkeypatch.setattr(simhash, "BUCKET_LIMIT", 20)
    split = simhash._spanning_links(values, 4)

    def groups(links):
        top = {int(v): int(v) for v in values}
        for a, b in links:
            old, new = top[a], top[b]
            top = {k: new if v == old else v for k, v in top.items()}
        return sorted(Counter(top.values()).values())

    assert groups(whole) == groups(split)


def test_large_buckets_are_split_before_they_are_dealt_out(spark):
    rng = random.Random(4)
    values = {sum(1 << b for b in rng.sample(range(60), rng.randint(0, 3))) for _ in range(300)}
    values |= {rng.getrandbits(62) for _ in range(50)}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    rows = simhash.bucketed(prints, 4, limit=20)
    sizes = lambda df: df.groupBy("mask", "key").count().agg(F.max("count")).first()[0]
    assert sizes(rows) < sizes(simhash.bucketed(prints, 4))
    buckets = {}
    for r in rows.collect():
        buckets.setdefault((r["mask"], r["key"]), set()).add(r["fingerprint"])
    together = {(a, b) for bucket in buckets.values() for a in bucket for b in bucket}
    near = {(a, b) for a in values for b in values if (a ^ b).bit_count() <= 4}
    assert near <= together


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(k, k + 1) for k in range(0, 40)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    got = dict(tuple(r) for r in components.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 140)}


def test_line_runs_keep_the_first_copy_only(spark):
    run = [prose(50 + k, 13) for k in range(5)]  # 65 words
    short = prose(90, 12)
    texts = [
        "\n".join([prose(1, 9), *run, prose(2, 9)]), "\n".join([prose(3, 9), short, *run, "", prose(4, 9)]),
        "\n".join([short, prose(5, 9)]), "\n".join(run), "\n".join([run[0], prose(6, 60), run[1]]),
    ]
    got = by_id(line_runs.drop_repeated_lines(table(spark, texts)), "text")
    assert got == {0: texts[0], 1: "\n".join([prose(3, 9), short, "", prose(4, 9)]), 2: texts[2], 3: "", 4: texts[4]}


def test_line_runs_with_a_passage_in_most_documents(spark):
    run = "\n".join(prose(70 + k, 13) for k in range(5))
    texts = [f"{prose(1000 + k, 9)}\n{run}\n{prose(5000 + k, 9)}" for k in range(300)]
    texts += [f"{prose(9000 + k // 2, 60)}\n{prose(20_000 + k, 5)}" for k in range(0, 40)]  # pairs with a line in common
    got = by_id(line_runs.drop_repeated_lines(table(spark, texts)), "text")
    for k, text in enumerate(texts):
        lines = text.split("\n")
        assert got[k] == (text if k == 0 or k >= 300 and k % 2 == 0 else "\n".join([lines[0], lines[-1]] if k < 300 else lines[1:]))


def test_backoff_scores_match_a_plain_model(spark):
    texts = [" ".join(random.Random(k).choice(["a", "B", "c", "dd"]) for _ in range(k % 9)) for k in range(120)] + ["zz a", None]
    docs = [[*(x or "").lower().split(), ""] for x in texts]
    held = [zlib.crc32(str(k).encode()) % 10 == 0 for k in range(len(texts))]
    words, pairs = Counter(), Counter()
    for d, h in zip(docs, held, strict=True):
        if not h:
            words.update(d)
            pairs.update(zip(["", *d], d))
    n, base = sum(words.values()), lambda w: (words[w] + 0.1) / (sum(words.values()) + 0.1 * (len(words) + 1))
    lost = backoff.discounts(*(sum(c == k for c in pairs.values()) for k in (1, 2, 3, 4)))

    def arc(a, w):
        after = {k: c for k, c in pairs.items() if k[0] == a}
        total = sum(after.values())
        if not total:
            return base(w)
        give = lambda c: lost[min(c, 3) - 1]
        own = pairs[a, w] - give(pairs[a, w]) if pairs[a, w] else 0
        return own / total + sum(map(give, after.values())) / total * base(w)

    got = by_id(backoff.score_texts(table(spark, texts)), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    for k, d in enumerate(docs):
        assert got[k][:4] == (held[k], len(d), sum(words[w] > 0 for w in d), n)
        assert got[k][4] == pytest.approx(sum(math.log10(base(w)) for w in d))
        assert got[k][5] == pytest.approx(sum(math.log10(arc(a, w)) for a, w in zip(["", *d], d)))


def test_successors_of_a_frequent_word_are_spread_over_all_buckets(spark):
    texts = [" ".join(f"the w{k}x{j}" for j in range(500)) for k in range(40)]
    docs = pd.DataFrame({"text": texts, "held_out": False, "block": 0})
    sizes = backoff._count_pairs(16)(docs)["size"]
    assert len(sizes) == 16 and sizes.max() < 1.2 * sizes.mean()
    # The scores do not depend on how many blocks and buckets there are.
    one, many = (by_id(backoff.score_texts(table(spark, texts), block_bytes=n), "score") for n in (8_000_000, 40_000))
    assert many == pytest.approx(one)


def test_counts_beyond_32_bits_are_kept():
    numbers = np.array([[0, 1, 2**32 + 5], [2**40, 7, 0]])
    assert backoff._unpacked_numbers(backoff._packed_numbers(numbers), 6).reshape(2, 3).tolist() == numbers.tolist()
    keys = np.array([3, 9], np.uint64)
    packets = backoff._packets(0, keys, np.array([[3 * 2**31, 5]]), 1)
    _, _, sums, _ = backoff._received(pd.concat([packets, packets]), 1)
    assert sums.tolist() == [[6 * 2**31, 10]]


def test_licenses_survive_spelling_case_and_copyright_lines(spark):
    mit = dict(reversed(licenses.WORDINGS))["MIT"]
    texts = ["Copyright (c) 2020 Someone\n\n" + mit.upper().replace("LICENSE", "LICENCE"), "a\nreleased under the MIT licence\nb", mit + " more", None]
    assert by_id(licenses.scan_licenses(table(spark, texts)), "license", "notices") == {
        0: ("MIT", []), 1: (None, ["MIT"]), 2: (None, []), 3: (None, []),
    }


@pytest.mark.parametrize("width", [60, 80, 1_000_000])
def test_every_wording_is_known_however_it_is_wrapped(spark, width):
    texts, names = [], []
    for name, text in licenses.WORDINGS:
        paragraphs = [textwrap.fill(p, width) for p in re.split(r"\n\s*\n", text)]
        texts += ["\n\n".join(paragraphs), textwrap.fill(text, width, break_on_hyphens=False)]
        names += [name, name]
    found = by_id(licenses.scan_licenses(table(spark, texts)), "license")
    assert [found[k] for k in range(len(names))] == names


def test_notices_in_very_long_lines_are_found(spark):
    padded = "released under the MIT licence" + "." * 2_000_000
    assert by_id(licenses.scan_licenses(table(spark, [f"a\n{padded}\nb", "b"])), "notices") == {0: ["MIT"], 1: []}


def test_whole_long_licenses_and_notices_after_a_copyright_are_found(spark):
    names = ["Apache-2.0", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0"]
    folder = os.path.join(os.path.dirname(licenses.__file__), "license_texts")
    texts = [open(f"{folder}/{x}.txt", encoding="utf-8").read() for x in names]
    # A made-up holder.
    texts.append("a\nCopyright (c) 2020 X. Released under the MIT License.\nb")
    found = by_id(licenses.scan_licenses(table(spark, texts)), "license", "notices")
    assert [found[k][0] for k in range(5)] == names
    assert found[5] == (None, ["MIT"])


def test_languages_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    model = language.learn_letters(docs.where(fold == 0), "text", "lang")
    found = language.identify(docs.where(fold == 1), model=model)  # from the text alone
    assert found.where(F.col("language") == F.col("lang")).count() >= 0.97 * found.count()
    noise = table(spark, ["q9$ 7x! zz0 " * 20, None])  # no language
    assert {r["language"] for r in language.identify(noise, model=model).collect()} == {"und"}


def test_a_rare_language_with_region_labels_is_learned_in_a_large_corpus(spark):
    # Made-up languages: one in the letters a to j, one in k to t.
    other = str.maketrans("abcdefghij", "klmnopqrst")
    rare = [(-k, prose(k, 40).translate(other), "pt-BR" if k % 2 else "pt_PT") for k in range(1, 9)]
    texts = F.element_at(F.array(*[F.lit(prose(k, 40)) for k in range(50)]), (F.col("id") % 50 + 1).cast("int"))
    common = spark.range(12_000).select(F.col("id").alias("doc_id"), texts.alias("text"), F.lit("en").alias("lang"))
    docs = common.union(spark.createDataFrame(rare, common.schema))
    found = language.identify(docs, declared=F.col("lang"))
    assert {r["language"] for r in found.where("doc_id < 0").collect()} == {"pt"}
    assert found.where("doc_id >= 0 and language = 'en'").count() == 12_000


def test_labels_that_are_no_language_are_not_learned(spark):
    rows = [(k, prose(k, 40), ["en", "zq", "xx-yy", "default"][k % 4]) for k in range(80)]  # made-up labels
    languages, _ = language.learn_letters(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "text", "lang")
    assert languages == ["en", "und"]


def test_packing_holds_every_token_once_and_matches_the_tokenizer(spark):
    from tokenizers import Tokenizer

    texts = ["It's 12 Ünï’s, ΑΣ <|endoftext|> 中文 á", "", None, prose(1, 9000), *[prose(k, k) for k in range(1, 200)]]
    rows = packing.pack(table(spark, texts), tokenizer_path()).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids = [[*tokenizer.encode(x or "", add_special_tokens=False).ids, 1] for x in texts]
    for r in rows:
        part = np.array(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]], "<u4")
        assert len(part) == r["length"] and zlib.crc32(part.tobytes()) == r["ids_crc32"]
    assert sum(r["length"] for r in rows) == sum(map(len, ids))
    places = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert places.get(r["sequence_id"], 0) == r["offset"]
        places[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(places.values()) <= 4096 and len(places) <= math.ceil(sum(map(len, ids)) / 4096) + 1


def test_best_fit_keeps_all_three_capacities():
    lengths = np.array([random.Random(k).randint(1, 60) for k in range(300)])
    bins = packing.best_fit(lengths, (100, 4, 5000), (1, 0.1, 0.1))
    for b in set(bins):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 4 and (own**2).sum() <= 5000


def test_winnowing_selects_what_a_plain_winnowing_selects(spark):
    texts = [prose(1, 80), "a b " * 40, "a b c", "", None, prose(2, 20)]
    got = by_id(winnow.fingerprint_edits(table(spark, texts)), "edited_sha256", "fingerprint", "near_next")
    for k, text in enumerate(texts):
        text, following = text or "", texts[(k + 1) % len(texts)] or ""
        half = len(text) // 2
        assert got[k][0] == hashlib.sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()
        hashes = [x.split(":") for x in got[k][1].split()]
        places = [int(p) for p, _ in hashes]
        assert places == sorted(places)
        runs = max(0, len(text.split()) - 4)
        if runs >= 16:  # every window of 16 runs has a selected one
            assert all(any(s <= p < s + 16 for p in places) for s in range(runs - 15))
    # All runs of a repeated pair of words take turns, so the rightmost of ties moves with the window.
    assert len({h for _, h in [x.split(":") for x in got[1][1].split()]}) == 1
    assert got[3][2] == 1.0


def test_places_and_hashes_of_a_fingerprint_stay_apart(spark):
    packed = spark.range(1).select(F.array(F.lit((5 << winnow.PLACE_BITS) | (2**31 - 1 - 20_000_000))).alias("x"))
    assert packed.select(winnow.fingerprint_text(F.col("x"))).first()[0] == "20000000:000000005"


def test_fingerprints_do_not_depend_on_the_slices(spark):
    docs = table(spark, [prose(k, 30 + k) for k in range(40)]).select("doc_id", "text", F.array(F.length("text").cast("long")).alias("own"))
    want = {k: docs.collect()[(k + 1) % 40]["text"] for k in range(40)}
    for slices in (1, 5, 30):
        assert {r["doc_id"]: r["next"]["text"] for r in winnow.with_next_document(docs, slices).collect()} == want


def test_archives_of_odd_and_empty_tables(spark, tmp_path):
    # An extra column has the name of one that the reader returns.
    schema = "page_id long, url string, html string, path string"
    rows = [(None, None, None, "x"), (None, "http://a.example/ä b", "<p>", "x"), (3, None, "<p>", "x"), (3, None, "<p>", "x")]
    found = warc.read_archives(warc.write_archives(spark.createDataFrame(rows, schema), f"file://{tmp_path}/odd")).collect()
    got = sorted((str(r["page_id"]), r["payload_bytes"], r["record_type"], str(r["refers_to"])) for r in found)
    assert got == [("3", 3, "response", "None"), ("3", 3, "response", "None"), ("None", 0, "response", "None"), ("None", 3, "revisit", "3")]
    none = warc.write_archives(spark.createDataFrame([], schema), f"file://{tmp_path}/none")
    assert warc.read_archives(none).count() == 0


def test_splits_of_an_archive_are_read_by_many_tasks(spark, tmp_path):
    pages = spark.createDataFrame([(k, None, prose(k, 3000)) for k in range(40)], "page_id long, url string, html string")
    files = warc.write_archives(pages.coalesce(1), f"file://{tmp_path}/a")
    size = files.first()["size"]
    read = warc.read_archives(files, split_bytes=size // 20).withColumn("task", F.spark_partition_id())
    assert read.count() == 40 and read.select("task").distinct().count() >= 10


def test_archives_round_trip_in_any_split(spark, tmp_path):
    pages = spark.createDataFrame(
        [(k, f"http://a.example/{k}", x) for k, x in enumerate(["<p>é</p>", None, "<p>é</p>", "", prose(1, 20_000), "<p>é</p>"])],
        "page_id long, url string, html string",
    )
    files = warc.write_archives(pages.coalesce(1), f"file://{tmp_path}/a")
    for size in (100, 5000, 1 << 20):
        rows = {r["page_id"]: r for r in warc.read_archives(files, size).collect()}
        assert {k: (r["record_type"], r["refers_to"]) for k, r in rows.items()} == {
            0: ("revisit", 5), 1: ("revisit", 3), 2: ("revisit", 5), 3: ("response", None), 4: ("response", None), 5: ("response", None),
        }
        for r in pages.collect():
            payload = (r["html"] or "").encode()
            assert rows[r["page_id"]]["payload_bytes"] == len(payload)
            assert rows[r["page_id"]]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert warc.archive_files(spark, f"file://{tmp_path}/a").count() == 1


def test_pipeline_stages_keep_the_columns_of_documents(spark, tmp_path):
    import corpus_pipeline

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns = docs.columns
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, base).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert json.dumps(docs.columns) == json.dumps(columns) or number == len(corpus_pipeline.STAGES) - 1, name
    assert docs.count() > 0
