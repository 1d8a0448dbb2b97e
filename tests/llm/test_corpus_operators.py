"""Corpus operators on small rows against brute force and SQL, odd rows included."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
from collections import Counter

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from planwatch.llm import lattice, language, near_dedup
from planwatch.llm.chats import RoleModel, format_chats, learn_roles, line_features
from planwatch.llm.components import components
from planwatch.llm.decontamination import benchmark_passages, drop_contaminated
from planwatch.llm.licences import licence_notices
from planwatch.llm.likelihood import fit_pieces, score_texts
from planwatch.llm.line_dedup import LINE_REPORT_SQL, drop_repeated_lines, line_report
from planwatch.llm.mixing import TARGETS_SQL, _sized, mix_report, mix_sources, text_quality
from planwatch.llm.quality import TEXT_COUNTS_SQL, clean_documents, quality_report
from planwatch.llm.token_counts import TokenCounter, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, holder string, copies string, row string"


def prose(seed: int, words: int) -> str:
    """Made-up sentences."""
    rng = random.Random(seed)
    made = ["".join(rng.choices(["ka", "lo", "mi", "tu", "re", "san"], k=rng.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(made[i : i + 12]).capitalize() + "." for i in range(0, words, 12))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: copies, shared and blank lines, nulls, symbols, one very long text."""
    texts = [prose(i, 40 + 30 * (i % 5)) for i in range(30)]
    texts += [texts[3], texts[3] + " Extra.", "A Shared Line Here.\n" + texts[4], "\ta shared line here. \n\n" + texts[5]]
    texts += [None, "", " \n\t\n", "É", "é É é É é É", "a | b | c | d", "wow!! wow!! wow!!\nwow!! wow!! wow!!", "x " * 30_000, "short line"]
    return [(i, text, "en", [None, "a", "b", "c", "d"][i % 5], len(text or ""), "extra", None, "extra") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def in_sql(rows, docs):
    base = duckdb.connect()
    base.register("documents_frame", docs.toPandas())
    base.sql("CREATE TABLE documents AS SELECT doc_id::BIGINT AS doc_id, text, source FROM documents_frame")
    return lambda sql: sorted(base.sql(sql).fetchall())


def found(df, *columns: str) -> list[tuple]:
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_line_report_equals_sql(docs, in_sql):
    assert found(line_report(docs), "doc_id", "n_lines", "n_dropped", "kept_sha256") == in_sql(LINE_REPORT_SQL)
    assert found(line_report(docs, batches=9, fanout=2), "doc_id", "n_dropped") == found(line_report(docs, batches=1), "doc_id", "n_dropped")


def test_kept_lines_are_the_reported_ones(docs):
    kept = drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    digests = {r.doc_id: hashlib.sha256((r.text or "").encode()).hexdigest() for r in kept.collect()}
    assert digests == dict(found(line_report(docs), "doc_id", "kept_sha256"))


def test_columns_of_the_caller_stay_as_they_are(docs):
    """Names that the operators use inside."""
    named = docs.selectExpr("*", "1 AS dropped_at", "2 AS lines", "3 AS verdict", "4 AS text_hash", "5 AS slice")
    for operator in (drop_repeated_lines, clean_documents, mix_sources):
        assert operator(named).where("dropped_at <> 1 OR lines <> 2 OR verdict <> 3 OR text_hash <> 4 OR slice <> 5").count() == 0


def test_halves_of_a_line_key_are_independent(spark):
    from planwatch.llm.line_dedup import _line_keys

    frame = spark.createDataFrame([(1, "a line to compare")], "doc_id long, text string")
    row = _line_keys(frame, 1).first()
    assert row.key_b != spark.range(1).select(F.xxhash64(F.lit("a line to compare"), F.lit(1))).first()[0] != row.key_a


def test_text_counts_equal_sql(docs, in_sql):
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert found(quality_report(docs), *columns) == in_sql(TEXT_COUNTS_SQL)


def test_a_text_of_many_million_characters_is_judged(spark):
    """100 times its length is more than an integer holds."""
    frame = spark.range(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a" * 49_990 + " the end.\n"), 450).alias("text"))
    assert found(quality_report(frame), "n_words", "base_failed", "kept") == [(1350, True, False)]


def test_quality_keeps_prose_and_removes_page_furniture(spark):
    good = prose(1, 120)
    rows = [(1, good), (2, good + "\nHome | News | Sport | More\nPrivacy policy."), (3, " | ".join(good.split())), (4, None)]
    kept = {r.doc_id: r.text for r in clean_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: good, 2: good}


def test_quality_keeps_sentences_of_other_scripts(spark):
    """Made-up words between the sentence marks of Hindi, Urdu, Arabic, Armenian, Amharic, Khmer and Burmese."""
    texts = [prose(i, 120).replace(".", mark) for i, mark in enumerate("।۔؟։።។။")]
    kept = clean_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert found(kept, "doc_id", "text") == list(enumerate(texts))


def test_mix_targets_equal_sql_and_are_met(docs, in_sql):
    report = mix_report(docs)
    expected = in_sql(TARGETS_SQL)
    got = found(report, "doc_id", "size", "source_size", "target")
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    assert np.allclose([r[3] for r in got], [r[3] for r in expected])
    by_source = report.join(docs.select("doc_id", "source"), "doc_id").groupBy("source")
    for row in by_source.agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.max("size").alias("most")).collect():
        assert abs(row.taken - row.target) <= row.most / 2 + 1
    assert report.where("taken > 3 * size").count() == 0
    assert found(report, "doc_id", "taken") == found(mix_report(docs.repartition(7)), "doc_id", "taken")
    assert found(mix_sources(docs), "doc_id") == found(report.where("taken > 0"), "doc_id")


def test_mix_takes_whole_passes_and_then_the_lowest_keys(docs):
    """The mix against a plain loop over each source's documents in the order of their sampling keys."""
    told = {row.doc_id: row for row in mix_report(docs).collect()}
    before: Counter = Counter()
    for row in _sized(docs, text_quality(F.col("text")), seed=0).orderBy("key", "doc_id").collect():
        source_size, target = told[row.doc_id].source_size, told[row.doc_id].target
        passes = int(target // source_size) if source_size else 0
        once_more = before[row.source] + row.size / 2 < target - passes * source_size
        before[row.source] += row.size
        assert told[row.doc_id].taken == row.size * (passes + once_more)


def test_mix_spreads_a_source_of_low_quality_and_keeps_rows_without_an_id(spark):
    """Made-up texts full of symbols, with null and repeated ids."""
    rows = [(None if i % 3 else i % 30, f"{i} # $ %% word {'w ' * (i % 7)}", "a" if i % 5 else "b") for i in range(2000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    report = mix_report(frame)
    assert report.count() == 2000 and report.where("taken > 3 * size").count() == 0
    taken = sorted(r.taken for r in report.collect())
    assert taken == sorted(r.taken for r in mix_report(frame.repartition(7)).collect())
    mixed = mix_sources(frame)
    assert mixed.where("doc_id IS NULL").count() > 0
    assert mixed.select(F.sum(F.col("copies") * F.size(F.split(F.trim("text"), " +")))).first()[0] == sum(taken)


def brute_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(codes: list[int]) -> list[int]:
    group = list(range(len(codes)))
    for a, b in itertools.combinations(range(len(codes)), 2):
        if (codes[a] ^ codes[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


def test_near_duplicates_equal_brute_force(docs, rows):
    codes = [brute_fingerprint(r[1]) for r in rows]
    expected = [(i, f"{code:016x}", group) for i, (code, group) in enumerate(zip(codes, brute_groups(codes), strict=True))]
    assert found(near_dedup.near_duplicates(docs), "doc_id", "fingerprint", "component_id") == expected
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert found(kept, "doc_id") == [(i,) for i, _, group in expected if i == group]


@pytest.mark.parametrize("max_bucket", [5, 1_000_000])
def test_links_connect_a_dense_cloud_of_fingerprints(spark, max_bucket):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(3)]
    codes = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(60)}
    codes = sorted(codes | {rng.getrandbits(64) for _ in range(40)})
    signed = np.array(codes, np.uint64).view(np.int64).tolist()
    roots = components(near_dedup.near_links(spark.createDataFrame([(c,) for c in signed], "fingerprint long"), 4, max_bucket))
    root = {r.node: r.root for r in roots.collect()}
    groups = brute_groups(codes)
    same = {(root.get(c, c), g) for c, g in zip(signed, groups, strict=True)}
    assert len(same) == len({r for r, _ in same}) == len(set(groups))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert found(components(links), "node", "root") == [(i, 0) for i in range(1, 41)] + [(101, 100)]


def test_benchmark_passages(spark, docs):
    item = " ".join(prose(99, 36).split())
    changed = item.replace(item.split()[0], "Other", 1)
    rows = [(1, prose(50, 80) + "\n" + item.upper() + prose(51, 80)), (2, changed), (3, prose(52, 200)), (4, None), (None, item)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id int, text string")
    short = spark.createDataFrame([(5, "Some words, then NO FIVE"), (6, "no five words"), (7, "no"), (8, "five")], "doc_id long, text string")
    three = spark.createDataFrame([(1, "No five words!"), (2, "five")], "item_id int, text string")
    assert found(benchmark_passages(short, three), "doc_id", "item_id", "first_word") == [(5, 2, 4), (6, 1, 0), (6, 2, 1), (8, 2, 0)]
    got = {(r.doc_id, r.item_id): r.similarity for r in benchmark_passages(texts, items).collect()}
    assert set(got) == {(1, 7), (2, 7), (None, 7)} and got[1, 7] == 1.0 and 0.8 <= got[2, 7] < 1
    assert {r.doc_id for r in drop_contaminated(texts, items).collect()} == {3, 4, None}
    assert benchmark_passages(texts, items.limit(0)).count() == 0
    in_blocks = benchmark_passages(texts.where("doc_id > 0"), items, block_chars=50)
    assert found(in_blocks, "doc_id", "item_id") == [(1, 7), (2, 7)]


def weighted_similarity(a: list[tuple], b: list[tuple]) -> float:
    shared = (Counter(a) & Counter(b)).total()
    return shared / (len(a) + len(b) - shared)


def test_benchmark_passages_equal_exact_windows(spark):
    """Made-up items with up to three words changed, against the exact similarity of every window."""
    rng = random.Random(5)
    plain = [prose(200 + i, rng.randint(50, 130)).replace(".", "").lower().split() for i in range(12)]
    texts = []
    for i in range(60):
        passage = list(plain[i % 12])
        for at in rng.sample(range(len(passage)), i % 4):
            passage[at] = f"changed{i}"
        around = prose(300 + i, 90).replace(".", "").lower().split()
        texts.append(around[:40] + passage[rng.randint(0, 6) :] + around[40:])

    def runs(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    exact = {}
    for (i, text), (k, item) in itertools.product(enumerate(map(runs, texts)), enumerate(map(runs, plain))):
        if set(text) & set(item):
            exact[i, k] = max(weighted_similarity(text[at : at + len(item)], item) for at in range(len(text) - len(item) + 1))
    docs, items = (spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(rows)], f"{key} long, text string") for key, rows in (("doc_id", texts), ("item_id", plain)))
    got = {(row.doc_id, row.item_id): row.similarity for row in benchmark_passages(docs, items).collect()}
    due = {pair for pair, similarity in exact.items() if similarity >= 0.8}
    assert 20 < len(due) < len(exact)
    assert set(got) <= due and len(got) >= 0.98 * len(due)
    assert all(similarity == pytest.approx(exact[pair]) for pair, similarity in got.items())


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = language.learn_languages(docs.where("doc_id % 2 = 0"), texts_per_language=50)
    right = language.predict_languages(docs.where("doc_id % 2 = 1"), model).join(docs, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_language_of_few_texts_with_many_copies(spark):
    """Copies neither hide a language nor weigh more than one text."""
    once = [("en", prose(1, 40)), ("en", prose(2, 40)), ("xx", "zu wy qo. " * 9)]
    copied = [row for row in once for _ in range(300)]
    few, many = (language.learn_languages(spark.createDataFrame(x, "lang string, text string"), 3) for x in (once, copied))
    assert few.languages == many.languages == ["en", "xx"]
    assert np.array_equal(few.runs, many.runs) and np.allclose(few.table, many.table)


def brute_code_length(learnt: list[bytes], text: bytes) -> float:
    """Bits for a text, byte by byte: the longest known context first, an escape for each that never had the byte."""
    follow: dict[bytes, Counter] = {}
    for known in (b"\n\n\n" + x for x in learnt):
        for i, order in itertools.product(range(3, len(known)), range(4)):
            follow.setdefault(known[i - order : i], Counter())[known[i]] += 1
    bits, padded = 0.0, b"\n\n\n" + text
    for i in range(3, len(padded)):
        for order in (3, 2, 1, 0):
            seen = follow.get(padded[i - order : i])
            if seen:
                everything = seen.total() + len(seen)
                if padded[i] in seen:
                    bits -= math.log2(seen[padded[i]] / everything)
                    break
                bits -= math.log2(len(seen) / everything)
        else:
            bits += 8
    return bits


def test_language_code_lengths_equal_plain_coding():
    learnt = [b"the cat sat on the mat", "là où ça".encode(), b"a", b"the then"]
    starts = np.cumsum([0, *map(len, learnt[:-1])])
    runs, times = np.unique(language.byte_runs(b"".join(learnt), starts), return_counts=True)
    model = language.LanguageModel({"xx": (runs, times)})
    for text in (b"the cat", b"zebra the", "où là?".encode(), b"t", b"\n\n", b"mat on cat sat the then a"):
        assert model.code_lengths(text, np.zeros(1, np.int64))[0, 0] == pytest.approx(brute_code_length(learnt, text))


def test_language_code_lengths_do_not_depend_on_neighbours(spark, docs):
    model = language.learn_languages(docs)
    alone = model.code_lengths(b"kalo mi.", np.zeros(1, np.int64))
    assert np.allclose(model.code_lengths(b"tuxkalo mi.re", np.array([0, 3, 11])), np.concatenate([model.code_lengths(b"tux", np.zeros(1, np.int64)), alone, model.code_lengths(b"re", np.zeros(1, np.int64))]))
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !"), (4, "ka")], "doc_id long, text string")
    assert found(language.predict_languages(odd, model), "doc_id", "lang_pred") == [(1, "und"), (2, "und"), (3, "und"), (4, "en")]
    assert language.predict_languages(odd, language.learn_languages(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def spellings(word: bytes, scores: dict[bytes, float]) -> list[tuple[float, int]]:
    """Log probability and length of every way to spell a word."""
    if not word:
        return [(0.0, 0)]
    return [(scores[word[:i]] + s, n + 1) for i in range(1, len(word) + 1) if word[:i] in scores for s, n in spellings(word[i:], scores)]


def test_lattice_equals_all_spellings():
    names = [b"a", b"b", b"c", b"ab", b"bc", b"abc", b"ca"]
    scores = lattice.rank_scores(len(names))
    pieces = lattice.Pieces(names, scores)
    words = sorted(bytes(w) for n in range(1, 7) for w in itertools.product(b"abc", repeat=n))
    by_word = [spellings(w, dict(zip(names, scores, strict=True))) for w in words]
    assert np.allclose(lattice.word_log_probabilities(words, pieces), [math.log(sum(math.exp(s) for s, _ in w)) for w in by_word])
    trie = lattice.Trie(words, pieces)
    assert trie.best_counts().tolist() == [-max((round(s, 9), -n) for s, n in w)[1] for w in by_word]
    expected = trie.expected_pieces(np.ones(len(words)))
    assert np.isclose(sum(len(n) * e for n, e in zip(names, expected, strict=True)), sum(map(len, words)))


def test_long_words_keep_all_spellings():
    names = [b"x", b"a", b"b", b"ab", b"bxa"]
    scores = lattice.rank_scores(len(names))
    pieces = lattice.Pieces(names, scores)
    for word in (b"x" * 63 + b"ab" + b"x" * 70, b"x" * 62 + b"abxab" + b"x" * 61 + b"ab"):
        ways = spellings(word, dict(zip(names, scores, strict=True)))
        assert np.allclose(lattice.word_log_probabilities([word], pieces), math.log(sum(math.exp(s) for s, _ in ways)))
        assert TokenCounter(pieces).count([word]) == [-max((round(s, 9), -n) for s, n in ways)[1]]
        assert b"".join(pieces.parts(word)) == word and b"ab" in b" ".join(pieces.parts(word))
    assert pieces.parts(b"ab" * 40) == [b"ab"] * 40


def test_long_parts_equal_tries():
    names = [b"x", b"xx", b"xxxxx", b"xy", b"yx", b"y"]
    pieces = lattice.Pieces(names, lattice.rank_scores(len(names)))
    word = b"xxxyxxxxxxyyxxx" * 9
    alone, trie = lattice.LongPart(word, pieces), lattice.Trie([word], pieces)
    assert np.allclose(alone.at_ends(alone.marginal()), trie.at_ends(trie.marginal()))
    assert alone.best_counts().tolist() == trie.best_counts().tolist()
    assert np.allclose(alone.expected_pieces(np.array([3.0])), trie.expected_pieces(np.array([3.0])))


def test_a_million_equal_characters_are_counted_soon():
    names = lattice.read_vocabulary(lattice.default_vocabulary())
    counter = TokenCounter(lattice.Pieces(names, lattice.rank_scores(len(names))))
    longest = max(len(name) for name in names if set(name) == {ord("=")})
    assert counter.count([b"=" * 1_000_000])[0] >= 1_000_000 // longest


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory):
    """A small made-up vocabulary file with every byte."""
    import base64

    path = tmp_path_factory.mktemp("vocabulary") / "ranks"
    pieces = [b" ka", b"lo", b"mi", b"tu", b"re", b"san", " несколько".encode(), *(bytes([i]) for i in range(256))]
    path.write_text("".join(f"{base64.b64encode(p).decode()} {i}\n" for i, p in enumerate(pieces)))
    return str(path)


def test_token_counts(spark, docs, vocabulary):
    rows = [(1, "x ka"), (2, " kalo\n\n"), (3, None), (4, ""), (5, "x несколько")]
    counts = [(1, 2), (2, 4), (3, 0), (4, 0), (5, 2)]
    assert found(token_counts(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary), "doc_id", "n_tokens") == counts
    assert token_counts(docs, vocabulary).count() == docs.count()


@pytest.mark.parametrize("common_words", [5, 200_000])
def test_text_likelihood(docs, rows, vocabulary, common_words):
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 3 > 0, vocabulary, common_words=common_words).collect()}
    words = {r[0]: (r[1] or "").encode().lower().split() + [None] for r in rows}
    train = [w for i, found_words in words.items() if i % 3 for w in found_words]
    counts = {w: train.count(w) for w in set(train)}
    for i, tokens in words.items():
        base = sum(math.log10((counts.get(w, 0) + 1) / (len(train) + len(counts) + 1)) for w in tokens)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(w in counts for w in tokens), len(train))
        assert got[i].held_out == (i % 3 == 0) and math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].score < 0


def test_pieces_are_fitted_in_four_rounds(spark):
    names = [b" ka", b"lo", b"ka", b"kalo", *(bytes([i]) for i in range(256))]
    words = spark.createDataFrame([(b"kalo", 5), (b"loka", 3), (b"ka", 2)], "word binary, count long")
    assert np.allclose(fit_pieces(words, names, 4), fit_pieces(words, names, 4, rounds=4))
    assert not np.allclose(fit_pieces(words, names, 4), fit_pieces(words, names, 4, rounds=3))


def test_licence_notices(spark):
    rows = [(1, prose(1, 60) + "\nReleased under the MIT License.\n" + prose(2, 30)), (2, prose(3, 90)), (3, None), (4, "Licensed under CC BY-NC 4.0.")]
    rows += [(i, prose(i, 80)) for i in range(5, 40)]
    notices = licence_notices(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found(notices, "doc_id", "paragraph", "family") == [(1, 5, "MIT"), (4, 0, "CC BY-NC")]


def test_wrapped_licence_notices(spark):
    gpl = (
        "This program is free software: you can redistribute it and/or modify\n"
        "it under the terms of the GNU General Public License as published by\n"
        "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."
    )
    bsd = (
        "Redistribution and use in source and binary forms, with or without\n"
        "modification, are permitted provided that the following conditions\nare met:"
    )
    rows = [(1, prose(1, 24) + "\n\n" + gpl), (2, bsd + "\n\n" + prose(2, 30)), (3, "Released under the MIT License.\nAll rights reserved.")]
    rows += [(i, prose(i, 80)) for i in range(5, 40)]
    notices = licence_notices(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found(notices, "doc_id", "paragraph", "family") == [(1, 3, "GPL"), (2, 0, "BSD"), (3, 0, "MIT"), (3, 1, "all rights reserved")]


def test_many_and_deeply_indented_licence_notices(spark):
    """A made-up list of dependencies, and a notice pushed far to the right."""
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that\nthe following conditions are met:"
    rows = [(1, "\n".join(["Released under the MIT License."] * 2000)), (2, bsd.replace("\n", "\n" + " " * 2000))]
    rows += [(i, prose(i, 80)) for i in range(5, 40)]
    notices = licence_notices(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found(notices, "doc_id", "paragraph", "family") == [(1, i, "MIT") for i in range(2000)] + [(2, 0, "BSD")]


def test_roles_lie_on_the_most_probable_path():
    """The path through a short made-up transcript against all paths."""
    told = [
        ("User: Where is it?\nAssistant: Over there.\nBehind the house.", ["+user", "+assistant", "assistant"]),
        ("User: I have a list.\nIt is long.\n\nAssistant: Show me.", ["+user", "user", "user", "+assistant"]),
    ]
    model = RoleModel(told)
    for text in ("User: A list?\nYes.\nAssistant: Good.\n\nWhere is it?", "No marker here?\nOver there.\n\nAssistant: Good."):
        lines = text.split("\n")
        shown = [sum(model.shown.get(f, model.unseen) for f in features) for features in line_features(lines)]

        def score(path: tuple[int, ...], shown=shown) -> float:
            return model.first[path[0]] + sum(model.follow[a, b] for a, b in itertools.pairwise(path)) + sum(x[i] for x, i in zip(shown, path, strict=True))

        best = max(itertools.product(range(len(model.states)), repeat=len(lines)), key=score)
        assert score(tuple(map(model.states.index, model.path(lines)))) == pytest.approx(score(best))


def test_chats_recover_roles_without_markers(spark):
    """Made-up chat turns; in every fourth conversation the second marker is missing."""
    rows = []
    for i in range(60):
        marker = "" if i % 4 == 0 else "Bot: "
        text = f"User: {prose(i, 5)}?\n\n{marker}{prose(i + 99, 30)}\n\nUser: thanks"
        reply = prose(i + 99, 30).count("\n")
        rows.append((i, text, ["+user", "user", "+bot", *["bot"] * (reply + 1), "+user"]))
    labelled = spark.createDataFrame(rows, "conv_id long, text string, line_states array<string>")
    model = learn_roles(labelled.where("conv_id < 40"))
    chats = format_chats(labelled.where("conv_id >= 40"), model).collect()
    assert all(r.roles == ["user", "bot", "user"] and r.chat.endswith("<|user|>\nthanks\n<|end|>\n") for r in chats)
    # What only looks like a marker is text.
    link = "http://example.org/x"
    assert model.turns(f"User: {link}\n\nBot: Answer: 42") == [("user", link), ("bot", "Answer: 42")]
    assert model.turns(f"{link}\n\nBot: yes")[0][1] == link
    blank = spark.createDataFrame([(1, None), (2, " \n")], "conv_id long, text string")
    assert found(format_chats(blank, model), "conv_id", "chat") == [(1, ""), (2, "")]


def test_empty_tables(docs, vocabulary):
    none = docs.limit(0)
    for result in (line_report(none), quality_report(none), mix_report(none), near_dedup.near_duplicates(none), token_counts(none, vocabulary),
                   score_texts(none, F.col("doc_id") > 0, vocabulary), licence_notices(none)):
        assert result.count() == 0
