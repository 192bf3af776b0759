"""Byte-level BPE, phrase mining and the source audit against libraries and plain Python, on small made-up rows."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from tessera.llm import byte_pairs, collocations, source_audit

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
SCHEMA = "doc_id long, text string, lang string, source string, word string, n long, rank int"


def made_up_rows():
    """Invented texts of few words, so that phrases and terms recur; nulls, blanks, long and repeated rows among them."""
    rng = random.Random(12)
    words = [a + b for a in ("ta", "Ro", "mi", "él", "su") for b in ("ka", "no", "ré", "1x", "-")]
    texts = []
    for i in range(260):
        few = rng.sample(words[:12], 4)
        texts.append("".join(rng.choice(few) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\x1c"]) for _ in range(rng.randint(0, 90))))
    texts += ["New York City. " * 30, "new york, new york city " * 9, None, "", " \n ", "x" * 100_000, "ta ta ta ta ta ta ta ta ta ta ta ta ta", *texts[:20]]
    kinds = ["en", "en", "de", None, ""]
    return [(i, t, kinds[i % 5], None if i % 11 == 0 else f"s{i * i % 4}", "w", 1, 2) for i, t in enumerate(texts)] + [
        (9_000, "...", "xx", "a", "w", 1, 2), (9_001, None, "xx", "b", "w", 1, 2)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def test_byte_pairs_equal_the_library_and_decode_back(docs, rows):
    coder = byte_pairs.coder(RANKS)
    library = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=coder.ranks, special_tokens={})
    got = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, RANKS), RANKS).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in got} == {r[0]: library.encode_ordinary(r[1] or "") for r in rows}
    assert {r.doc_id: bytes(r.decoded).decode() for r in got} == {r[0]: r[1] or "" for r in rows}


@pytest.mark.parametrize("letters", ["ab", "aé", "東京日本", "etaoin shrdlu", "'st \n \x1c1½"])
def test_long_runs_merge_as_in_the_library(letters):
    coder = byte_pairs.coder(RANKS)
    library = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=coder.ranks, special_tokens={})
    text = "".join(random.Random(3).choices(letters, k=5_000))
    assert np.frombuffer(coder.encode(text), "<u4").tolist() == library.encode_ordinary(text)


def best_phrases(rows, top):
    """The phrases by counting every one in plain Python."""
    lower = {c: c + 32 for c in range(65, 91)}
    totals, counts = Counter(), defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            totals[lang if lang is not None else "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang if lang is not None else "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < 10:
                continue
            if len(phrase) == 2 and any(f[t] >= 10 and 2 * f[t] >= a and phrase in (t[:2], t[1:]) for t in f if len(t) == 3):
                continue
            score, k = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return out


@pytest.mark.parametrize("ranked", [1 << 16, 4])
def test_phrases_equal_plain_counts(docs, rows, monkeypatch, ranked):
    monkeypatch.setattr(collocations, "RANKED", ranked)     # 4: most words and pairs have no rank
    want = best_phrases(rows, 40)
    assert len(want) > 80 and any(w[2].count(" ") == 2 for w in want)
    assert sorted(map(tuple, collocations.mine_phrases(docs, 40).collect())) == sorted(want)


def test_tiles_count_dense_and_sparse_pairs():
    rng = np.random.default_rng(4)
    left, right = (np.concatenate([rng.integers(0, 300, 150_000), rng.integers(0, 1 << 16, 30_000)]) for _ in range(2))
    a, b, n = collocations.count_tiles(left, right)
    assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == Counter(zip(left.tolist(), right.tolist()))


def differences(rows):
    """The source audit by comparing every term of every two sources."""
    counts, found = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        counts[lang or ""][source or ""].update(terms)
        found[lang or ""].update(set(terms))
    out = []
    for lang, sources in counts.items():
        kept = [t for t, n in found[lang].items() if n >= 10]

        def shares(count):
            tokens = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (tokens + 2 * len(kept)) for t in kept}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        whole, each = shares(sum(sources.values(), Counter())), {s: shares(c) for s, c in sources.items()}
        for source, p in each.items():
            pairs = [(-sum(gap(p[t], q[t]) for t in kept), other) for other, q in each.items() if other != source]
            terms = [(-gap(p[t], whole[t]), t) for t in kept if sources[source][t] and p[t] > whole[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out += [(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(values)]
    return out


@pytest.mark.parametrize("held", [500_000, 50])
def test_source_audit_equals_plain_sums(docs, rows, held):      # 50: many runs to merge
    want = differences(rows)
    assert {w[2] for w in want} == {"pair", "term"} and ("xx", "a", "pair", "b", 0, 1) in want
    assert sorted(map(tuple, source_audit.audit_sources(docs, held).collect())) == sorted(want)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for frame in (byte_pairs.encode_texts(empty, RANKS), collocations.mine_phrases(empty), source_audit.audit_sources(empty)):
        assert frame.count() == 0
