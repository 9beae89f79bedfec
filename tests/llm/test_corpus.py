"""Quality rules, near duplicates, repeated passages, mixing and the pipeline."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewise.llm import mixing, near_duplicates, quality_rules, repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(rng: random.Random, words: int) -> list[str]:
    """Invented words for the tests; twenty thousand different ones."""
    return [f"w{rng.randrange(20000)}" for _ in range(words)]


def table(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, "en", source, len(t) if t else None) for i, t in texts], SCHEMA)


# Made up: nulls, blanks, a long text, odd spaces and repeated lines.
ODD = [None, "", " \n\t ", "one", "one two", "a b c d e a b c d e a b c d e", "x\n\n x\nx\nx y", "# $ %%% a|b <c>",
       "a b c d e f a b c d e", "long word " * 4000, "\x0b\x0cvertical\rtab", "Übung macht DEN Meister! Ja?"]


def counts(text):
    """Text statistics in plain Python."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_text_statistics_equal_plain_python(spark, sf0001):
    real = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    texts = dict(enumerate(ODD + real))
    for r in quality_rules.judge(table(spark, texts.items()), []).collect():
        expected = counts(texts[r.doc_id])
        assert tuple(r[c] for c in quality_rules.STATISTICS) == expected, texts[r.doc_id]
        failed = expected[0] < 10 or 100 * expected[4] > 20 * expected[0]
        assert (r.base_failed, r.kept) == (failed, not failed)


def test_rules_separate_labelled_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    rules = quality_rules.fit_rules(docs.filter("doc_id % 3 > 0"), labels)
    assert rules
    judged = quality_rules.judge(docs.filter("doc_id % 3 = 0"), rules).filter("not base_failed").join(labels, "doc_id")
    right = judged.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_rules_without_labels_keep_all(spark):
    docs = table(spark, [(1, "some words that say very little but are more than ten of them")])
    assert quality_rules.fit_rules(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int")) == []
    assert quality_rules.keep_good(docs, []).columns == docs.columns
    assert quality_rules.keep_good(docs, []).count() == 1


def shingles(text, width):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def smallest_reachable(sets, percent):
    """Component of every id by comparing all pairs."""
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[n + 1 :]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("width,percent,block", [(3, 85, 256), (5, 80, 16)])
def test_components_equal_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(width)
    texts = [*ODD, "One  TWO", "one\ntwo"]
    base = made_up(rng, 130)
    for edits in [0] * 10 + [1, 2, 3, 4, 5, 6] * 20:  # near copies around the threshold, in one large group
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = f"edit{rng.randrange(10**9)}"
        texts.append(" ".join(copy))
    chain = made_up(rng, 200)
    texts += [" ".join(chain[8 * i : 8 * i + 120]) for i in range(9)] + [" ".join(made_up(rng, 60)) for _ in range(40)]
    rng.shuffle(texts)
    rows = dict(enumerate(texts))
    sets = {i: shingles(t, width) for i, t in rows.items()}
    expected = smallest_reachable(sets, percent)
    got = near_duplicates.similar_documents(table(spark, rows.items()), width, percent).collect()
    assert {r.doc_id: r.component_id for r in got} == expected
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_repeated_passages_go_and_the_rest_stays(spark):
    rng = random.Random(3)
    sentence = lambda n: " ".join(made_up(rng, n)).capitalize() + ". "
    passage = "".join(sentence(12) for _ in range(5))
    plain = {i: "".join(sentence(9) for _ in range(6)) for i in range(20)}
    rows = {i: t + "\n" + (passage + "\n" if i % 4 == 0 else "") + f"Short line {i}.\n" for i, t in plain.items()}
    rows |= {100: None, 101: "", 102: "same short line.\n", 103: "same short line.\n", 104: passage + passage}
    got = {r.doc_id: r.text for r in repeated_passages.remove_repeats(table(spark, rows.items())).collect()}
    assert got.keys() == rows.keys()
    for i, text in rows.items():
        if i == 104:
            assert not got[i].strip()
        elif text and passage in text and i > 0:
            assert got[i] == text.replace(passage, "").replace("\n\nShort", "\nShort") or passage not in got[i]
            assert plain[i].strip() in got[i] and f"Short line {i}." in got[i]
        else:
            assert got[i] == text
    left = repeated_passages.cut_repeats(table(spark, rows.items()))
    assert left.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert {r.doc_id for r in left.collect()} == rows.keys() - {104}


def test_a_passage_pasted_into_the_middle_of_sentences_is_found(spark):
    rng = random.Random(8)
    words = lambda n: " ".join(made_up(rng, n))
    passage = words(60)
    rows = {i: f"{words(5 + i)} {passage} {words(30 - i)}. {words(40)}." for i in range(12)}
    got = {r.doc_id: r.text for r in repeated_passages.remove_repeats(table(spark, rows.items())).collect()}
    assert got[0] == rows[0]
    for i in range(1, 12):
        begin, end = rows[i].split(passage)
        assert got[i].startswith(begin) and got[i].endswith(end)
        assert len(got[i].split()) <= len(rows[i].split()) - 25


def naive_targets(sizes, weights, most):
    """Share by weight, cut at the limit and share the excess again until nothing is cut."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, rest = {}, set(names), float(sum(sizes.values()))
    while open_:
        unit = rest / sum(weight[s] for s in open_)
        over = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        for s in over or open_:
            target[s] = most * sizes[s] if over else unit * weight[s]
        rest -= sum(target[s] for s in over)
        open_ = open_ - over if over else set()
    return target


def test_mix_meets_its_targets_and_repeats(spark):
    rng = random.Random(5)
    docs, sizes, n = [], {}, 0
    for source, count in {"b": 3, "a": 1, "C": 700, "ä": 200, None: 90, "z": 0, "empty": 4}.items():
        for _ in range(count):
            words = 0 if source == "empty" else rng.choice([1, 20, 50, 300, 2000])
            docs.append((n, " ".join(["w"] * words) if words else rng.choice([None, "", " "]), "en", source, 0))
            sizes[source], n = sizes.get(source, 0) + words, n + 1
    table_ = spark.createDataFrame(docs, SCHEMA)
    drawn = mixing.draw_copies(table_).collect()
    assert sorted(r.doc_id for r in drawn) == list(range(n))
    targets, taken = naive_targets(sizes, mixing.WEIGHTS, 3), {}
    for r in drawn:
        source = docs[r.doc_id][3]
        assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source]) and 0 <= r.copies <= 3
        taken[source] = taken.get(source, 0) + r.copies * r.size
    for source in ("C", "ä", None):
        assert taken[source] == pytest.approx(targets[source], rel=0.02)
    again = mixing.draw_copies(table_.repartition(5)).collect()
    assert sorted(again) == sorted(drawn)
    rows = mixing.mix(table_)
    assert rows.columns == table_.columns
    assert rows.count() == sum(r.copies for r in drawn)


def sentences(rng: random.Random, n: int) -> str:
    return " ".join(" ".join(made_up(rng, 12)) + "." for _ in range(n))


def test_one_row_stays_of_rows_with_the_same_id_and_text(spark):
    rng = random.Random(11)
    rows = [(i, sentences(rng, 8)) for i in range(30)]
    docs = table(spark, rows + rows)
    assert sorted((r.doc_id, r.text) for r in near_duplicates.keep_one_of_each(docs).collect()) == rows
    assert sorted((r.doc_id, r.text) for r in repeated_passages.cut_repeats(docs).collect()) == rows


def test_texts_under_one_id_and_clashing_names(spark):
    rng = random.Random(14)
    passage, own, other = (sentences(rng, n) for n in (6, 5, 9))
    rows = [(1, passage), (2, own + "\n" + passage), (2, other), (2, other)]
    names = ["_spans", "_id", "_doc_id", "spans", "doc", "version", "row", "key", "n", "place", "a.b"]
    docs = table(spark, rows).select("*", *(F.lit(i).alias(c) for i, c in enumerate(names)))
    cut = repeated_passages.remove_repeats(docs)
    assert sorted(cut.columns) == sorted(docs.columns)
    # The text that repeats nothing is left whole beside one under the same id that does.
    expected = sorted([(1, passage), (2, own), (2, other), (2, other)])
    assert sorted((r.doc_id, r.text.strip()) for r in cut.collect()) == expected
    left = repeated_passages.cut_repeats(docs)
    assert left.columns == docs.columns
    # Row by row, the second of two equal ones goes.
    assert sorted((r.doc_id, r.text.strip()) for r in left.collect()) == sorted({*expected})
    assert {tuple(r)[-len(names):] for r in left.collect()} == {tuple(range(len(names)))}


@pytest.mark.parametrize("ids", ["null", "repeated"])
def test_mix_meets_its_targets_whatever_the_ids(spark, ids):
    rng = random.Random(12)
    rows = [(None if ids == "null" else i % 7, " ".join(["w"] * rng.choice([20, 50, 90])), "en", "ab"[i % 2], 0) for i in range(600)]
    sizes = {s: sum(len(r[1].split()) for r in rows if r[3] == s) for s in "ab"}
    taken = dict.fromkeys("ab", 0)
    for r in mixing.mix(spark.createDataFrame(rows, SCHEMA)).collect():
        taken[r.source] += len(r.text.split())
    assert taken == pytest.approx(naive_targets(sizes, mixing.WEIGHTS, mixing.MOST_COPIES), rel=0.02)


def test_rows_without_an_id_are_compared_like_others(spark):
    rng = random.Random(13)
    texts = sorted(sentences(rng, 8) for _ in range(20))
    docs = table(spark, [(None, t) for t in texts + texts])
    assert sorted(r.text for r in near_duplicates.keep_one_of_each(docs).collect()) == texts
    assert sorted(r.text for r in repeated_passages.cut_repeats(docs).collect()) == texts


def test_operators_take_odd_and_empty_tables(spark, odd, sf001):
    odd_docs, labels = spark.read.parquet(f"{odd}/documents.parquet"), spark.read.parquet(f"{odd}/labels.parquet")
    for docs in (odd_docs.withColumn("node", F.lit(1)).withColumn("target", F.lit("x")), odd_docs.filter(F.lit(False))):
        n = docs.count()
        rules = quality_rules.fit_rules(docs, labels)
        assert quality_rules.judge(docs, rules).count() == n
        assert near_duplicates.similar_documents(docs).count() == n
        assert repeated_passages.remove_repeats(docs).count() == n
        assert mixing.draw_copies(docs).count() == n


def test_last_stage_gives_the_texts_back(spark):
    import corpus_pipeline

    docs = table(spark, enumerate(t for t in ODD if t is not None))
    coded = corpus_pipeline.encode(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in coded.collect()) == sorted((r.doc_id, r.text) for r in docs.collect())


def test_last_stage_needs_one_python_worker_a_task(spark, capsys):
    import corpus_pipeline

    corpus_pipeline.encode(spark, table(spark, [(1, "one text")]), "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_pipeline_encodes_what_its_stages_keep(spark, sf0001):
    import corpus_pipeline

    rows = corpus_pipeline.run(spark, sf0001).collect()
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert rows and {r.doc_id for r in rows} <= {r.doc_id for r in docs.collect()}
    assert all(len(r.token_ids) == 4 * r.n_tokens and r.n_tokens for r in rows)


def test_band_keys_change_only_where_a_register_does(spark):
    from pricewise.llm.near_duplicates import REGISTERS, band_keys

    sketch = np.arange(REGISTERS, dtype="<u2")
    other = sketch.copy()
    other[5] += 1
    rows = spark.createDataFrame([(0, bytearray(sketch.tobytes())), (1, bytearray(other.tobytes()))], "id int, sketch binary")
    a, b = (r.k for r in rows.select("id", band_keys("sketch", 4).alias("k")).orderBy("id").collect())
    assert len(a) == REGISTERS // 4 and [i for i, (x, y) in enumerate(zip(a, b)) if x != y] == [1]
