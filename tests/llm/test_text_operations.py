"""Every operation against a plain version of itself, on small rows with odd cases.

All texts, addresses, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import collections
import dataclasses
import hashlib
import itertools
import math
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from crashlens.llm import secrets, substring_dedup
from crashlens.llm.decontamination import drop_contaminated, find_benchmark_passages
from crashlens.llm.language import keep_known_languages, learn_languages, predict_languages
from crashlens.llm.licenses import scan_licenses
from crashlens.llm.packing import pack_documents, plan_sequences
from crashlens.llm.quality import judge_quality, learn_rules, rejected
from crashlens.llm.secrets import find_secrets, mask_secrets
from crashlens.llm.simhash import drop_near_duplicates, near_duplicate_groups, near_links
from crashlens.llm.substring_dedup import remove_repeats
from crashlens.llm.url_filter import judge_urls

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, fp string, rule int, spans string"
SENTENCE = "the quick brown fox jumps over one lazy dog while seven wizards mix potions in a cold dark tower. "
ODD = [None, "", " \n\t", "a", "é" * 300, "é" * 300, "x" * 5000, SENTENCE * 4, SENTENCE * 4, "ZZ " + SENTENCE * 3 + "end", "1 2 3", "A\x00b\n\nA\x00b"]


def _frame(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, None, len(t or ""), "clash", i, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def docs(spark, data_root):
    """Odd texts, then whole documents with nulls and copies; extra columns have the names of working columns."""
    some = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).where("doc_id < 250").orderBy("doc_id").select("text")
    return _frame(spark, ODD + [r.text for r in some.collect()])


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def _empty(docs):
    return docs.limit(0)


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(("crowded", "heavy"), [(20_000, 10_000), (1, 10_000), (20_000, 1)])
def test_repeats_equal_a_count_of_every_string(docs, texts, monkeypatch, crowded, heavy):
    monkeypatch.setattr(substring_dedup, "HEAVY", heavy)
    data = {i: t.encode() for i, t in texts.items()}
    times = collections.Counter(b[i : i + 200] for b in data.values() for i in range(len(b) - 199))
    for row in remove_repeats(docs, crowded=crowded).collect():
        b = data[row.doc_id]
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - 199):
            if times[b[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(c for c, g in zip(b, gone) if not g)
        spans = int((np.diff(np.concatenate(([False], gone)).astype(int)) == 1).sum())
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == (len(b), len(b) - len(kept), spans, hashlib.sha256(kept).hexdigest())
    assert remove_repeats(_empty(docs)).count() == 0


def test_near_duplicates_equal_all_pairs(docs):
    rows = near_duplicate_groups(docs).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    root = {i: i for i in prints}
    for _ in prints:
        before = dict(root)
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    assert {r.doc_id: r.component_id for r in rows} == root
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == sorted(set(root.values()))
    assert near_duplicate_groups(_empty(docs)).count() == 0


@pytest.mark.parametrize("crowded", [4000, 20, 1])
def test_a_large_family_of_near_copies_is_linked_in_any_shards(spark, crowded):
    rng = np.random.default_rng(5)
    family = [int(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 4), replace=False))) ^ (0xF0F << 52) for _ in range(400)]
    values = sorted({v - (v >> 63 << 64) for v in [*family, 0, 2**64 - 1, 2**63, *(int(v) for v in rng.integers(0, 2**63, 100))]})
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    def groups(links):
        root.update((v, v) for v in values)
        for a, b in links:
            low, high = sorted((top(a), top(b)))
            root[high] = low
        return {v: top(v) for v in values}

    plain = groups([(a, b) for a, b in itertools.combinations(values, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 2])
    found = near_links(spark.createDataFrame([(v,) for v in values], "fp bigint"), crowded=crowded).collect()
    assert groups(found) == plain


def test_benchmark_passages_equal_a_plain_search(spark, docs, texts):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, SENTENCE), (10, SENTENCE), (2, "lazy dog"), (3, None), (4, ""), (5, texts[40]), (None, "fox")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    phrases = collections.defaultdict(set)
    for item, text in items[:-1]:
        w = words(text)
        for a in range(max(1, len(w) - 12) if w else 0):
            phrases[tuple(w[a : a + 13])].add(str(item))
    expected = {}
    for i, text in texts.items():
        w, hit, found = words(text), set(), set()
        for n, a in itertools.product({len(p) for p in phrases}, range(len(w))):
            if len(w[a : a + n]) == n and (p := tuple(w[a : a + n])) in phrases:
                hit.update(range(a, a + n))
                found |= phrases[p]
        expected[i] = (len(w), len(hit), len(found), _sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(w))
    for size in (8_000_000, 300):  # in one pass, and in several
        rows = find_benchmark_passages(docs, benchmark, block_bytes=size).collect()
        assert {r.doc_id: tuple(r)[1:6] for r in rows} == expected
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, e in expected.items() if not e[4]}


def test_packing_gives_back_every_token(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = pack_documents(docs).collect()
    got = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows}
    expected = {}
    for i, e in zip(texts, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)):
        ids = np.array([*e.ids, 0], "<u4")
        expected |= {(i, k // 2048): (k, len(ids[k : k + 2048]), zlib.crc32(ids[k : k + 2048].tobytes())) for k in range(0, len(ids), 2048)}
    assert got == expected
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(pieces)))
        assert [a for a, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert pack_documents(_empty(docs)).count() == 0


def test_large_pieces_pair_and_small_ones_fill_gaps():
    slots = plan_sequences({60: 2, 40: 1, 35: 2, 5: 1, 25: 1}, 100)
    assert len({s.sequence for s in slots}) == 3
    assert {(s.length, s.offset) for s in slots} >= {(60, 0), (40, 60), (35, 60)}


def test_languages_are_learned(spark, docs, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    truth = {r.doc_id: r.lang for r in table.select("doc_id", "lang").collect()}
    held = [r for r in predict_languages(table).collect() if r.held_out]
    assert {r.doc_id for r in held} == {i for i in truth if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum(truth[r.doc_id] == r.lang_pred for r in held) >= 0.97 * len(held)
    odd = {r.doc_id: r for r in predict_languages(docs).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (0, 1, 2, 10))
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert not {0, 1, 2, 10} & {r.doc_id for r in keep_known_languages(docs).collect()}
    assert keep_known_languages(docs).columns == docs.columns
    assert predict_languages(_empty(docs)).count() == 0


def test_languages_with_few_documents_keep_their_byte_runs(spark):
    rare = "vuzo kipu vuzo kipu "
    rows = [(i, "en", SENTENCE) for i in range(200)] + [(200, "xx", rare * 3)]
    model = learn_languages(spark.createDataFrame(rows, "key long, lang string, text string"), max_contexts=60)
    assert model.code_lengths([rare.encode()])[0, model.languages.index("xx")] < 4 * len(rare)


def test_further_languages_change_no_tree(spark):
    schema = "key long, lang string, text string"
    words = {"aa": "the cat sat on the mat ", "bb": "der hund liegt im garten ", "cc": "собака лежит в саду "}  # made up for the test
    rows = [(10 * i + k, lang, w * (1 + k)) for i, (lang, w) in enumerate(words.items()) for k in range(10)]
    few = learn_languages(spark.createDataFrame(rows[:10], schema), max_contexts=20)
    many = learn_languages(spark.createDataFrame(rows, schema), max_contexts=20)
    texts = [w.encode() for w in words.values()] + [b"", "½ dog".encode()]
    assert many.languages == list(words)
    assert few.code_lengths(texts)[:, 0].tolist() == many.code_lengths(texts)[:, 0].tolist()
    assert many.code_lengths(texts)[:3].argmin(1).tolist() == [0, 1, 2]


def test_code_lengths_equal_a_walk_down_the_tree(spark):
    text = "abracadabra abra"  # made up for the test
    model = learn_languages(spark.createDataFrame([(1, "xx", text)], "key long, lang string, text string"))
    padded = b"\0\0\0" + text.encode()

    def chance(context: bytes, byte: int) -> float:
        after = [padded[i + 3] for i in range(len(text)) if padded[i + 3 - len(context) : i + 3] == context]
        shorter = chance(context[1:], byte) if context else 1 / 256
        if not after or context[-1:] == b"\0":
            return shorter
        return (after.count(byte) or len(set(after)) * shorter) / (len(after) + len(set(after)))

    for other in (text, "bard", "zebra"):
        line = b"\0\0\0" + other.encode()
        bits = -sum(math.log2(chance(line[i : i + 3], line[i + 3])) for i in range(len(other)))
        assert abs(model.code_lengths([other.encode()])[0, 0] - bits) < 1e-4


SECRETS = "é token=secret=abc Token = \"abcdefgh\" SECRET:  'x' AKIA0123456789AB AKIAAKIA " + "0a" * 16 + " " + "0a" * 15 + " -----BEGIN RSA PRIVATE KEY-----"


def test_secrets_are_found_once_per_text(spark, docs, texts, scratch):
    rows = docs.union(_frame(spark, [SECRETS, SECRETS]).selectExpr("doc_id + 10000 as doc_id", *docs.columns[1:]))
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)

    def plain(t):
        found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(t) if len(m[2]) >= 8]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 16]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 32]
        return [f"{k}:{a}:{b}" for a, _, k, b in sorted(found)]

    ledger = f"{scratch}/ledger"
    got = {r.doc_id: r for r in find_secrets(rows, ledger).collect()}
    for i, t in {**texts, 10000: SECRETS, 10001: SECRETS}.items():
        assert got[i].base_sha256 == _sha(",".join(plain(t)))
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(sum(s.startswith(k) for s in plain(t)) for k in ("assign", "access", "hex"))
    assert "private_key" in got[10000].spans
    scanned = spark.read.parquet(ledger).count()
    assert scanned == len(set(texts.values())) + 1
    find_secrets(rows, ledger)
    assert spark.read.parquet(ledger).count() == scanned
    masked = mask_secrets(rows, ledger)
    text = masked.where("doc_id = 10000").first()
    assert masked.columns == docs.columns and "abcdefgh" not in text.text and "0a" * 16 not in text.text
    assert text.text.startswith("é [SECRET]") and text.n_chars == len(text.text)
    assert {r.doc_id: r.text for r in masked.collect() if r.doc_id in (0, 6, 7)} == {0: None, 6: ODD[6], 7: ODD[7]}


@pytest.mark.parametrize("change", [{"needs": "="}, {"valid": lambda hit: hit != "x"}])
def test_any_change_of_a_rule_scans_anew(spark, monkeypatch, change):
    before = secrets.rule_version()
    assert secrets.rule_version() == before
    monkeypatch.setattr(secrets, "RULES", (dataclasses.replace(secrets.RULES[0], **change), *secrets.RULES[1:]))
    assert secrets.rule_version() != before


def test_quality_counts_and_learned_rules(spark, docs, texts):
    good = [f"{SENTENCE}{i} " + " ".join(f"w{i * k % 97}q{k}" for k in range(60)) for i in range(60)]
    bad = [" ".join(f"{chr(97 + k % 26)}{i}" + "#" * 3 for k in range(70)) for i in range(60)]
    rows = docs.union(_frame(spark, good + bad).selectExpr("doc_id + 10000 as doc_id", *docs.columns[1:]))
    labels = spark.createDataFrame([(10000 + i, int(i < 60), 0) for i in range(120)] + [(3, None, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in judge_quality(rows, labels).collect()}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = collections.Counter(tuple(w[a : a + 5]) for a in range(len(w) - 4))
        repeated = {a + k for a in range(len(w) - 4) if windows[tuple(w[a : a + 5])] > 1 for k in range(5)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        counts = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i])[1:7] == (*counts, len(w) < 10 or 100 * len(repeated) > 20 * len(w))
    assert all(got[10000 + i].kept == (i < 60) for i in range(120))
    assert judge_quality(_empty(docs), labels.limit(0)).count() == 0


def test_quality_rules_use_measures_that_are_mostly_zero(spark):
    columns = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long"
    few_symbols = lambda i: i >= 600 and i % 10 == 0
    measured = spark.createDataFrame([(i, 50, 250, int(few_symbols(i)), 0, 0, 5, 5) for i in range(1200)], columns)
    labels = spark.createDataFrame([(i, int(i < 600)) for i in range(1200)], "doc_id long, quality int")
    found = measured.where(rejected(learn_rules(measured, labels)).isNotNull()).collect()
    assert {r.doc_id for r in found} == {i for i in range(1200) if few_symbols(i)}


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow")]
    urls = {
        "http://A.Example.NET/en/x://y?q": ("a.example.net", "/en/x://y", "example.net/en/", "allow"),
        "http://net": ("net", "", None, "allow"), "https://a.net/#x": ("a.net", "/", "net/", "block"),
        "http://a.xnet/en/": ("a.xnet", "/en/", None, "allow"), "no url": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "://org/fr/\n?#": ("org", "/fr/\n", "org/fr/", "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate([*urls, *urls])], "page_id long, url string, host string")
    got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [*urls.values(), *urls.values()]


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = {
        "LICENSE": "Released under the MIT License.", "a/b/COPYING.txt": "x\nLicensed under the Apache License, Version 2.0.\ny",
        "a/b/c/d.py": SENTENCE, "a/e.py": None, "a/b/own.py": "This work is licensed under the GNU General Public License, version 3.",
    }
    rows = spark.createDataFrame([(p, t, "clash") for p, t in files.items()] + [(None, SENTENCE, "clash")], "path string, text string, folder string")
    got = {r.path: (r.license, r.origin) for r in scan_licenses(rows).collect()}
    assert got == {
        "LICENSE": ("MIT", "own"), "a/b/COPYING.txt": ("Apache-2.0", "own"), "a/b/c/d.py": ("Apache-2.0", "a/b"),
        "a/e.py": ("MIT", ""), "a/b/own.py": ("GPL-3.0", "own"), None: (None, None),
    }
    assert scan_licenses(rows.limit(0)).count() == 0


@pytest.mark.parametrize("others", [0, 3000])
def test_licence_scores_depend_on_neither_corpus_size_nor_neighbours(spark, others):
    notices = {
        "Example is released under the MIT License.": "MIT", "This project is licensed under the MIT License": "MIT",
        "Docs: Licensed under the Apache License, Version 2.0": "Apache-2.0", "Released under the Foo License": None,
    }
    rows = [(t, t) for t in notices] + [(f"other{i}", f"{SENTENCE} unlike{i}") for i in range(others)]
    found = scan_licenses(spark.createDataFrame(rows, "path string, text string")).where("path not like 'other%'").collect()
    assert {r.path: r.license for r in found} == notices
    assert all(r.score == (1 if r.license else 0) for r in found)


def test_licences_are_known_by_title_and_identifier(spark):
    texts = {
        "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\nCopyright (C) 1989, 1991": "GPL-2.0",
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright (C) 2007": "GPL-3.0",
        "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright (C) 2007": "LGPL-3.0",
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n": "CC0-1.0", "MOZILLA PUBLIC LICENSE\nVersion 1.1\n\n1. Definitions.": "MPL-1.1",
        "// SPDX-License-Identifier: MIT\nint x;": "MIT", "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
        "it is free software under the terms of the GNU General Public License as\npublished by the Free Software Foundation; either\nversion 3 of the License": "GPL-3.0",
    }
    rows = spark.createDataFrame([(t, t) for t in texts], "path string, text string")
    assert {r.path: r.license for r in scan_licenses(rows).collect()} == texts


def test_a_denied_licence_is_none(spark):
    texts = {
        "This work is not licensed under the MIT License.": None, "It isn't released under the Apache License, Version 2.0": None,
        "Not for sale. Released under the MIT License.": "MIT", "BSD 3-Clause License\n\nCopyright (c)": "BSD-3-Clause",
        "BSD 2-Clause License": "BSD-2-Clause", "Not licensed under the MIT License. Licensed under the Apache License, Version 2.0": "Apache-2.0",
    }
    rows = spark.createDataFrame([(t, t) for t in texts], "path string, text string")
    assert {r.path: r.license for r in scan_licenses(rows).collect()} == texts


def test_many_matches_are_found_in_place(spark):
    """Spans and masks equal a plain search, also where matches fill several levels of runs."""
    line = re.compile(r"AKIA[A-Z0-9]{12,}|(?<![0-9a-f])[0-9a-f]{32,}")
    made = ["é😀 AKIA" + "Z" * 12 + " and " + "0a" * 16 + ".\n", "x" * 1500 + " " + "f" * 40 + " "]
    texts = [made[0] * 1500 + "tail", made[1] * 40, "none", made[0]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    spans = {r.doc_id: r.spans for r in find_secrets(df).collect()}
    hidden = {r.doc_id: r.text for r in mask_secrets(df).collect()}
    for i, text in enumerate(texts):
        found = [(m.start(), m.end(), "access" if m[0].startswith("AKIA") else "hex") for m in line.finditer(text)]
        assert spans[i] == ",".join(f"{kind}:{a}:{b}" for a, b, kind in found)
        assert hidden[i] == line.sub("[SECRET]", text)


def test_numerals_are_no_letters(spark):
    rows = [(i, SENTENCE * 3, "en") for i in range(20)] + [(20, "½ ① Ⅷ 12", None), (21, "½ é", None)]
    found = {r.doc_id: r.lang_pred for r in predict_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert (found[20], found[21]) == ("und", "en")


def test_texts_are_worked_on_in_small_runs(spark):
    """A worker's memory follows the text at hand, not the rows that Spark sends at once."""
    from crashlens.llm import textmap

    def prepare():
        return lambda texts: [[sum(len(t or b"") for t in texts)] * len(texts), [len(t or b"") for t in texts]]

    docs = spark.range(40).selectExpr("id", "if(id = 7, null, repeat('word ', 100000 + cast(id as int))) as text").coalesce(1)
    found = textmap.add_text_columns(docs, "text", "together bigint, own bigint", prepare, keep_text=False).collect()
    assert [(r.id, r.own) for r in found] == [(i, 0 if i == 7 else 5 * (100000 + i)) for i in range(40)]
    assert max(r.together for r in found) <= 4 << 20
