"""Corpus operators against brute force, on rows made up for these tests: copies, near copies, shared
passages, nulls, empty texts, repeated rows, a very long text and columns with clashing names."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

import corpus_pipeline
from sparkmart.llm.byte_repeats import remove_repeated_bytes
from sparkmart.llm.components import connected_components
from sparkmart.llm.decontamination import find_passages
from sparkmart.llm.exact_dedup import drop_copies, exact_groups, misra_gries
from sparkmart.llm.language_id import identify_language, train_language_model
from sparkmart.llm.licenses import detect, license_rules, scan_licenses
from sparkmart.llm.line_dedup import drop_repeated_lines
from sparkmart.llm.mixing import mix_sources
from sparkmart.llm.near_dedup import near_groups
from sparkmart.llm.ngram_join import _sets_of, jaccard_groups
from sparkmart.llm.phrase_repeats import remove_repeated_phrases
from sparkmart.llm.repeats import settle
from sparkmart.llm.suffix_tree_lm import score_texts

SCHEMA = "doc_id bigint, text string, lang string, source string, row string, id string, mix_words bigint"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    word = lambda: "".join(pick.choices("abcdeéß", k=pick.randint(2, 7)))
    base = [" ".join(word() for _ in range(120)) for _ in range(12)]
    texts = [*base, *base[:4], *[base[0]] * 5, None, None, "", " \n ", "123 !?", "a", "A b", "a B", "ab " * 300, "x" * 700]
    for i in range(30):
        words = base[i % 6].split()
        words[pick.randrange(120)] = word().upper()
        texts.append(" ".join(words[: pick.randint(90, 120)]) + f"\nA line that {i % 3} has in common\n{word()}")
    texts.append(" ".join(word() for _ in range(20_000)))
    common = " ".join(word() for _ in range(30))
    texts += [" ".join([word(), word(), common, word(), word()]) for _ in range(40)]
    sources = [None, "b", "a", "é", "a", "a"]
    return [(i, t, "xx" if i % 2 else None, sources[i % 6], "r", "i", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def collected(df, *columns):
    return {r["id"]: tuple(r[c] for c in columns) for r in df.collect()}


def texts_of(rows):
    return [(r[0], r[1] or "") for r in rows]


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_exact_groups(docs, rows):
    groups = defaultdict(list)
    for i, text in texts_of(rows):
        groups[text].append(i)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert collected(exact_groups(docs, counters=3), "keep_id", "group_size", "kept") == want
    assert drop_copies(docs.unionByName(docs)).count() == len(groups)


def test_misra_gries_keeps_frequent_values():
    counts = misra_gries(Counter({"a": 50, "b": 3, "c": 2, "d": 1}), 2)
    assert counts == {"a": 48, "b": 1}


def linked_groups(texts, percent):
    """Number of shingles and smallest linked id of every text, by comparing all pairs of different sets."""
    sets = {}
    for i, text in texts:
        words = WORD.findall(small(text))
        sets[i] = frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()
    first = {}
    for i, s in sets.items():
        first.setdefault(s, i)
    group = {i: i for i in first.values()}
    for a in group:
        for b in group:
            x, y = sets[a], sets[b]
            if b < a and x and y and group[a] != group[b] and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(s), group[first[s]] if s else i) for i, s in sets.items()}


@pytest.mark.parametrize("groups_of,percent", [(near_groups, 75), (jaccard_groups, 80)])
def test_linked_documents(docs, rows, groups_of, percent):
    want = linked_groups(texts_of(rows), percent)
    for block in (7, 1000):
        assert collected(groups_of(docs, block=block), "n_shingles", "component_id") == want
    assert collected(near_groups(docs), "kept") == {i: (i == c,) for i, (_, c) in linked_groups(texts_of(rows), 75).items()}


@pytest.mark.parametrize("groups_of,percent", [(near_groups, 75), (jaccard_groups, 80)])
def test_large_groups_of_near_copies(spark, groups_of, percent):
    """Hundreds of copies of one text with up to four words changed, others with far more, and texts that share a passage."""
    pick = random.Random(11)
    word = lambda: "".join(pick.choices("abcdefgh", k=5))
    base, passage = [word() for _ in range(100)], [word() for _ in range(40)]
    texts = []
    for i in range(700):
        words = list(base) if i % 7 else [word() for _ in range(30)] + passage + [word() for _ in range(pick.randrange(9))]
        for _ in range(pick.randrange(5) if i % 10 else 12):
            words[pick.randrange(len(words))] = word()
        texts.append((i, " ".join(words)))
    found = collected(groups_of(spark.createDataFrame(texts, "doc_id bigint, text string").repartition(4), block=40), "n_shingles", "component_id")
    assert found == linked_groups(texts, percent)


def test_patterned_texts_differ(spark):
    """Two texts of 1,024 letters in which each half is the inverse of the other at every doubling."""
    a = "a"
    for _ in range(10):
        a += a.translate(str.maketrans("ab", "ba"))
    b = a.translate(str.maketrans("ab", "ba"))
    docs = spark.createDataFrame([(1, a), (2, b), (3, f"{a}\n{a}"), (4, " ".join([a] * 20)), (5, " ".join([b] * 20))], "doc_id bigint, text string")
    assert [r["component_id"] for r in near_groups(docs).orderBy("id").collect()] == [1, 2, 3, 4, 5]
    assert {r["id"]: r["n_dropped"] for r in drop_repeated_lines(docs).collect()} == {1: 0, 2: 0, 3: 2, 4: 0, 5: 0}
    assert {r["n_removed"] for r in remove_repeated_phrases(docs).collect()} == {0}
    assert {r["id"]: r["n_known"] for r in score_texts(docs, docs.where("doc_id = 1")).collect()} == {1: 2, 2: 1, 3: 3, 4: 21, 5: 1}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 60), (60, 50), (7, 7)], "a bigint, b bigint")
    assert collected(connected_components(links), "component") == {i: (0,) for i in range(41)} | {50: (50,), 60: (50,)}


def test_repeated_bytes(docs, rows):
    seen, want = set(), {}
    for i, text in texts_of(rows):
        data = text.encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        want[i] = (sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(data, gone, strict=True) if not g))
    assert collected(remove_repeated_bytes(docs), "n_removed", "n_spans", "kept") == want


def test_repeated_phrases(docs, rows):
    seen, want = set(), {}
    for i, text in texts_of(rows):
        words = WORD.findall(text)
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert collected(remove_repeated_phrases(docs), "n_words", "n_removed", "text") == want


def test_stretches_are_settled_alike_in_any_batches():
    """Keys with one, some and many contents, marked or not, against a plain reading of all rows at once."""
    pick = random.Random(3)
    marker = -(2**63)
    for _ in range(60):
        rows = {(pick.randrange(4), pick.choice([marker, *range(9)] if pick.random() < 0.1 else range(pick.choice([1, 3, 9]))), pick.randrange(50), pick.randrange(9)) for _ in range(80)}
        rows = sorted((k, c, i, s, 0 if c == marker else 5 << 2) for k, c, i, s in rows)
        want = []
        for n, (k, c, i, s, rest) in enumerate(rows):
            contents = {r[1] for r in rows if r[0] == k}
            kind = 1 if n and rows[n - 1][:2] == (k, c) else 0 if len(contents) == 1 else 3 if marker in contents or len(contents) > 5 else 2
            want += [(i, s << 32 | rest | kind)] * bool(kind and rest)
        cuts = sorted(pick.choices(range(len(rows) + 1), k=pick.randrange(20)))
        names = ["key", "content", "id", "start", "rest"]
        batches = [pa.RecordBatch.from_arrays([pa.array([r[j] for r in rows[a:b]], pa.int64()) for j in range(5)], names=names) for a, b in zip([0, *cuts], [*cuts, len(rows)])]
        assert sorted((r["id"], r["part"]) for batch in settle(iter(batches), large=5) for r in batch.to_pylist()) == sorted(want)


@pytest.mark.parametrize("batches", [1, 6])
def test_repeated_lines(docs, rows, batches):
    key = lambda line: small(line.strip(" \t\n\v\f\r"))
    first, want = {}, {}
    for i, text in texts_of(rows):
        lines = text.split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first.setdefault(key(line), i) == i]
        want[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert collected(drop_repeated_lines(docs, batches=batches, fanout=2), "n_lines", "n_dropped", "text") == want


@pytest.mark.parametrize("words_per_automaton", [50_000, 40])
def test_benchmark_passages(spark, docs, rows, words_per_automaton):
    items = [(1, " ".join(rows[0][1].split()[5:30])), (2, "A, b!"), (3, None), (4, "..."), (5, " ".join(rows[3][1].split()[:12]))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = find_passages(docs, benchmark, words_per_automaton=words_per_automaton).collect()
    by_id = {r["id"]: r for r in found}
    assert (by_id[0]["n_hit"], by_id[0]["items"]) == (25, ["1"])
    assert rows[0][1].encode()[by_id[0]["spans"][0]["start"] : by_id[0]["spans"][0]["end"]].decode() == items[0][1]
    assert {r["id"] for r in found if r["items"] == ["2"]} == {i for i, t in texts_of(rows) if t in ("A b", "a B")}
    assert by_id[1]["n_hit"] == 0 and by_id[3]["n_hit"] == 12


def test_benchmark_items_without_id_or_text(spark):
    """Their words are hit, but they are not listed; an id may stand once with a text and once without."""
    docs = spark.createDataFrame([(1, "one two, three"), (2, "Four five"), (3, "six")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(None, "two three"), ("b", None), ("b", "four"), (None, None), ("a", "FOUR!")], "item_id string, text string")
    for words in (50_000, 1):
        assert collected(find_passages(docs, benchmark, words_per_automaton=words), "n_hit", "items") == {1: (2, []), 2: (1, ["a", "b"]), 3: (0, [])}


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "plain words", "en"), (2, "½ ² ⅷ 12", None), (3, "12 é", None)], "doc_id bigint, text string, lang string")
    assert collected(identify_language(docs, train_language_model(docs)), "lang_pred") == {1: ("en",), 2: ("und",), 3: ("en",)}


def test_licenses(spark):
    texts = [(1, "Released under the MIT License."), (2, "SPDX-License-Identifier: Apache-2.0"), (3, None), (4, "a smit license"),
             (5, "GNU General Public License version 3, or the Apache License, Version 2.0. Apache license")]
    found = {r["id"]: r for r in scan_licenses(spark.createDataFrame(texts, "doc_id int, text string")).collect()}
    assert {i: r["labels"] for i, r in found.items()} == {1: ["mit"], 2: ["apache-2.0"], 3: [], 4: [], 5: ["apache", "apache-2.0", "gpl", "gpl-3"]}
    assert sorted(m["word"] for m in found[5]["mentions"]) == [1, 8, 13]
    assert len(license_rules()) > 200


def test_license_names_in_running_text(spark):
    lines = {
        "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0", "CC BY-SA 3.0": "cc-by-sa-3.0", "under CC-BY-NC-ND": "cc-by-nc-nd", "Apache 2.0 license": "apache-2.0",
        "It is GPLv3 code": "gpl-3", "GNU GPL": "gpl", "LGPL v2.1": "lgpl-2.1", "BSD license": "bsd", "3-clause BSD": "bsd-3-clause", "the new BSD license": "bsd-3-clause",
        "Mozilla Public License": "mpl", "Mozilla Public License 2.0": "mpl-2.0", "MIT-licensed": "mit", "Apache 2.0 web server, cc by mail": "",
        "Leeds won the EPL 2-0": "", "mpl 1": "", "cc by 2": "", "under the EPL 2.0": "epl-2.0", "MPL 2.0 licensed": "mpl-2.0", "Licensed under CC BY 4.0": "cc-by-4.0",
    }
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string")
    found = collected(scan_licenses(docs), "labels", "score")
    assert {line: ",".join(found[i][0]) for i, line in enumerate(lines)} == lines
    assert all((found[i][1] > 0) == bool(label) for i, label in enumerate(lines.values()))


def test_license_mentions_equal_brute_force(spark):
    """All places of the base phrases, in texts made up of their words and odd gaps between them."""
    pick = random.Random(9)
    parts = ["MIT", "license", "apache", "general", "public", "License", "smit", "é", "2"]
    texts = ["".join(pick.choice(parts) + pick.choice([" ", "\n", "-", ", ", ""]) for _ in range(pick.randrange(80))) for _ in range(300)] + [None, ""]
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for r in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small(texts[r["id"]] or ""))
        want = {(i, label) for i in range(len(words)) for phrase, label in phrases.items() if tuple(words[i : i + len(phrase)]) == phrase}
        assert r["n_words"] == len(words) and len(r["mentions"]) == len(want) and {(m["word"], m["label"]) for m in r["mentions"]} == want
        assert {label for _, label in want} <= set(r["labels"])


def test_sentences_of_license_texts(spark):
    """Each sentence counts by itself, in the words and signs of its license."""
    lines = {
        "Redistributions of source code must retain the above copyright notice, this list of conditions": "bsd",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES": "mit",
        "software distributed under the License is distributed on an \"AS IS\" BASIS,": "apache-2.0",
        "This library is free software; you can redistribute it and/or\n * modify it": "lgpl",
        "The Software shall be used for Good, not Evil.": "json",
        "has waived all copyright and related or neighboring rights to this work": "cc0-1.0",
        "It may not be reproduced in whole or in part without prior written permission.": "proprietary",
        "You may not use the kitchen for commercial purposes; altered plans were plainly marked.": "",
    }
    found = collected(scan_licenses(spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string")), "labels")
    assert {line: ",".join(found[i][0] if isinstance(found[i], tuple) else found[i]) for i, line in enumerate(lines)} == lines


def test_license_detections_contained_in_stronger_ones_go():
    pick = random.Random(5)
    parts = ["licensed under the apache license version 2 0", "apache license", "mit license", "all rights reserved", "gnu general public license version 3",
             "this source code form is subject to the terms of the mozilla public license version 2 0", "spdx license identifier mit", "other words"]
    text = " ".join(pick.choices(parts, k=60))
    words = {r.keyword for r in license_rules()}
    found = [(m.start(), m.end(), r) for r in license_rules() for m in r.pattern.finditer(text)]
    want = {
        (s, e, r.priority) for s, e, r in found
        if not any(a <= s and e <= b and (o.priority > r.priority or o.priority == r.priority and b - a > e - s) for a, b, o in found)
    }
    assert {(d.start, d.end, d.rule.priority) for d in detect(text, words)} == want
    assert len(detect("mit license " * 50_000, words)) == 50_000


def test_source_mix(docs, rows):
    mixed = mix_sources(docs, rows_per_range=4).collect()
    size = {i: len(WORD.findall(t)) for i, t in texts_of(rows)}
    assert {r["id"]: r["size"] for r in mixed} == size
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in mixed)
    for source in {r["source"] for r in mixed}:
        own = [r for r in mixed if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 0.5
        assert own[0]["target"] <= 2 * own[0]["source_size"]
    assert sum({r["source"]: r["target"] for r in mixed}.values()) == pytest.approx(1.5 * sum(size.values()))
    assert {(r["id"], r["taken"]) for r in mix_sources(docs.repartition(2), rows_per_range=4).collect()} == {(r["id"], r["taken"]) for r in mixed}


def test_language_and_scores_of_held_out_texts(spark):
    pick = random.Random(1)
    text = lambda letters: " ".join("".join(pick.choices(letters, k=5)) for _ in range(40))
    rows = [(i, text("abcdef" if i % 2 else "defghi"), "ab" if i % 2 else "gh") for i in range(200)] + [(200, None, "ab"), (201, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = train_language_model(docs.where("doc_id < 100"))
    found = collected(identify_language(docs, model), "lang_pred")
    assert all(found[i] == (lang,) for i, _, lang in rows[100:200])
    assert found[200] == found[201] == ("und",)
    scores = collected(score_texts(docs, docs.where("lang = 'ab' and doc_id < 100")), "score", "n_tokens")
    assert min(scores[i][0] for i in range(101, 200, 2)) > max(scores[i][0] for i in range(100, 200, 2))
    assert scores[200][1] == 1


def test_every_language_is_learned(spark):
    pick = random.Random(2)
    letters = {f"l{k:03}": "".join(chr(0x4E00 + 5 * k + i) for i in range(5)) for k in range(203)}
    text = lambda lang: " ".join("".join(pick.choices(letters[lang], k=4)) for _ in range(12))
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(letters) * 2)] + [(999, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    want = {i: lang or "und" for i, _, lang in rows}
    assert {i: x[0] for i, x in collected(identify_language(docs, train_language_model(docs)), "lang_pred").items()} == want
    few = docs.where("lang < 'l007' or lang is null")
    whole, parts = (collected(identify_language(few, train_language_model(few, languages_at_once=n)), "lang_pred", "score") for n in (200, 3))
    assert {i: x[0] for i, x in parts.items()} == {i: x[0] for i, x in whole.items()}
    assert all(parts[i][1] == pytest.approx(whole[i][1]) for i in whole)


def test_empty_tables_and_null_columns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    nulls = spark.createDataFrame([(None,) * 7, (None,) * 7, (1, None, None, None, None, None, None)], SCHEMA)
    operators = [exact_groups, near_groups, jaccard_groups, remove_repeated_bytes, remove_repeated_phrases, drop_repeated_lines, scan_licenses, mix_sources,
                 lambda d: score_texts(d, d), lambda d: identify_language(d, train_language_model(d)), lambda d: find_passages(d, d, item_col="doc_id")]
    for operator in operators:
        assert operator(empty).count() == 0
        assert operator(nulls).count() == 3


def test_pipeline_keeps_columns_and_drops_copies(spark, docs, rows, scratch):
    folder = f"{scratch}/corpus"
    docs.write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "words that no document has")], "item_id bigint, text string").write.mode("overwrite").parquet(f"{folder}/benchmark.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert sorted(out.columns) == sorted(docs.columns)
    kept = {r["doc_id"]: r for r in out.collect()}
    assert kept
    assert len({r["text"] for r in kept.values()}) == len(kept)


def test_pipeline_removes_exactly_the_rejected_rows(spark, scratch):
    """Copies, near copies, texts without letters and a benchmark passage, each also in rows without an id."""
    pick = random.Random(8)
    text = lambda: " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(60))
    base, leaked, clean, other = text(), text(), text(), text()
    rows = [(1, base), (2, base + " end"), (3, base), (None, f"so {leaked}"), (None, clean), (6, leaked), (6, other), (None, "½ 12"), (8, None), (9, "...")]
    rows = [(i, t, "xx" if i == 1 else None, "s", "r", "i", 1) for i, t in rows]
    folder = f"{scratch}/odd_corpus"
    spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(None, leaked)], "item_id bigint, text string").write.mode("overwrite").parquet(f"{folder}/benchmark.parquet")
    kept = sorted((r["doc_id"] or 0, r["text"]) for r in corpus_pipeline.run(spark, folder).collect())
    assert kept == [(0, clean), (2, base + " end"), (6, other)]


def test_only_wanted_languages_go_on(spark):
    rows = [(i, ("abc bca cab " if i % 2 else "xyz zyx yxz ") * 5 + str(i), "ab" if i % 2 else "xy") for i in range(20)]
    docs = spark.createDataFrame([(*r, None, None, None, None) for r in rows], SCHEMA)
    assert {r["doc_id"] % 2 for r in corpus_pipeline.known_language(spark, docs, "", ["ab"]).collect()} == {1}
    assert corpus_pipeline.known_language(spark, docs, "").count() == 20


def test_sets_of_candidates_take_one_python_process_a_task(spark):
    """Made-up texts; only the wanted document's set is built, and null texts and ids do no harm."""
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "g h"), (3, None), (None, "a b")], "id bigint, text string")
    found = _sets_of(docs, spark.createDataFrame([(1, 0), (3, 0)], "id bigint, own int"), 5)
    assert found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("MapInArrow") == 1
    assert {(r["id"], len(r["items"]) // 8) for r in found.collect()} == {(1, 2), (3, 0)}
