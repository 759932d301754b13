"""The source audit against sums over all terms."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cinerank.llm import divergence, jobs

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(rows):
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]
        held[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = set()
    for lang in held:
        kept = [term for term, n in held[lang].items() if n >= 3]
        whole = sum((counts[group] for group in counts if group[0] == lang), Counter())

        def prices(n):
            total = sum(n[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (n[term] + 1) // total for term in kept}

        q = prices(whole)
        shares = {source: prices(n) for (other, source), n in counts.items() if other == lang}
        for source, p in shares.items():
            found = [("pair", item, sum((p[t] - r[t]) ** 2 // r[t] for t in kept)) for item, r in shares.items() if item != source]
            terms = [("term", t, (p[t] - q[t]) ** 2 // q[t]) for t in kept if counts[lang, source][t] and p[t] > q[t]]
            for part, limit in ((found, None), (terms, 200)):
                ranked = sorted(part, key=lambda row: (-row[2], row[1].encode()))[:limit]
                out |= {(lang, source, *row, rank) for rank, row in enumerate(ranked, 1)}
    return out


def _rows(frame):
    rows = [tuple(r) for r in frame.select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_equals_brute_force(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("lang", "source", "text").collect()
    assert _rows(jobs.audit_sources(spark, f"{data_root}/{folder}")) == brute_force(map(tuple, docs))


# Made-up documents: nulls, a language without kept terms, one with a single source, sources without terms.
ODD = [("en", f"s{k % 5}", "One two Two THREE éa " * (k % 4) + f"x{k % 3} 1two") for k in range(20)]
ODD += [("en", None, None), ("en", "quiet", "12 34"), (None, "a", "rare"), (None, "b", "words"), ("de", "only", "das das"), ("de", "only", "das"), ("de", "only", "Das")]


@pytest.mark.parametrize("side", [1, 3, 256])
def test_odd_rows_and_sources_on_several_sides(spark, monkeypatch, side):
    monkeypatch.setattr(divergence, "_SIDE", side)
    monkeypatch.setattr(divergence, "_TERMS", 3)
    docs = spark.createDataFrame([(*row, "extra") for row in ODD], "lang string, source string, text string, term string")
    assert _rows(divergence.audit(docs)) == brute_force(ODD)


def test_no_documents(spark):
    assert divergence.audit(spark.createDataFrame([], "lang string, source string, text string")).collect() == []


def test_joint_tables_are_cut_into_blocks_without_loss():
    rng = np.random.default_rng(3)
    counts = np.floor(rng.pareto(0.7, (500, 12))).astype(np.int64)
    totals = [int(n) for n in counts.sum(0) + 600]
    p = np.array([[1 + 10**9 * (int(n) + 1) // total for n, total in zip(row, totals)] for row in np.vstack([counts, np.zeros((7, 12), np.int64)])])
    assert (divergence.price_joint_tables(counts, totals, 7) == ((p[:, :, None] - p[:, None]) ** 2 // p[:, None]).sum(0)).all()
