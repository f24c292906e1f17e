"""Phrases against a plain count of all runs of words; the texts are made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from dockwise.llm import collocations, word_runs

SCHEMA = "text string, lang string, phrase string"


def plain_phrases(rows, min_count, percent, top):
    found, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                found[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, counts in found.items():
        scored = []
        for phrase, a in counts.items():
            longer = [n for other, n in counts.items() if len(other) > len(phrase) and n >= min_count
                      and phrase in (other[:-1], other[1:])]
            if len(phrase) < 2 or a < min_count or any(100 * n >= percent * a for n in longer):
                continue
            cuts = []
            for cut in range(1, len(phrase)):
                left, right = counts[phrase[:cut]], counts[phrase[cut:]]
                cuts.append((1_000_000 * a * a // (left * right), cut, left, right))
            score, _, left, right = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        result += [(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def made_up_texts():
    rng = np.random.default_rng(3)
    words = ["New", "york", "the", "zebra", "été", "字", "x\x1cy", "a"] + [f"w{i}" for i in range(12)]
    texts = []
    for _ in range(60):
        chosen = rng.choice(words, 40, p=[.1] * 4 + [.05] * 4 + [.4 / 12] * 12)
        texts.append("".join(w + str(rng.choice([" ", "  ", "\t", ", ", "\n", ".", "\x0b"], p=[.7, .1, .05, .05, .05, .025, .025]))
                             for w in chosen))
    langs = ["en", "de", None]
    return [(t, langs[i % 3]) for i, t in enumerate(texts)] + [(None, "en"), ("", "fr"), (" \t.", None), (texts[0], "en")]


def test_phrases_match_a_plain_count(spark):
    rows = [tuple(r) for r in made_up_texts()]
    docs = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA).repartition(5)
    for min_count, percent, top in ((3, 50, 1000), (2, 80, 7)):
        found = collocations.top_phrases(collocations.scored_phrases(docs, min_count, percent), top)
        expected = plain_phrases(rows, min_count, percent, top)
        assert sorted(map(tuple, found.collect())) == expected
        assert expected


def test_no_documents_give_no_phrases(spark):
    assert collocations.scored_phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_of_large_counts_are_exact(spark):
    rows = [(999_999_999_999, 1_000_000_000_007, 999_999_999_999), (10, 10, 10), (3_037_000_501, 3_037_000_502, 9_999_999_999)]
    df = spark.createDataFrame(rows, "a long, l long, r long").select("a", "l", "r", collocations._score("a", "l", "r").alias("s"))
    assert all(r.s == 1_000_000 * r.a * r.a // (r.l * r.r) for r in df.collect())


def test_runs_are_counted_once_across_blocks(monkeypatch):
    monkeypatch.setattr(word_runs, "CHUNK_BYTES", 16)
    monkeypatch.setattr(word_runs, "BLOCK_WORDS", 5)
    text = "one two three. four one two three four one, two one two three four five six " * 9
    pieces = [re.findall(r"[^ ]+", p) for p in re.split("[.,\n]", text + "\nlast one")]
    runs = word_runs.WordRuns()
    blocks = [*runs.add((text + "\nlast one").encode()), runs.take()]
    for size in (1, 2, 3):
        found = Counter()
        for block in blocks:
            at = block.runs(size)
            found.update(zip(*(block.words(at + i).to_pylist() for i in range(size)), strict=True))
        assert found == Counter(tuple(p[i:i + size]) for p in pieces for i in range(len(p) - size + 1))


def test_rare_phrases_of_frequent_pairs_are_not_sent(spark):
    texts = ["red fox"] * 5 + ["fox den"] * 5 + ["red fox den"] + ["old red fox"] * 4
    docs = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string").repartition(3)
    rows = collocations.count_stripes(docs, collocations.frequent_runs(docs, 4)).collect()
    sent = {(prefix, word) for r in rows for prefix, words in zip(r.prefix, r.next, strict=True) for word in words}
    assert ("old red", "fox") in sent and ("red", "fox") in sent and ("red fox", "den") not in sent


def test_few_words_wait_however_many_languages_there_are(monkeypatch):
    monkeypatch.setattr(word_runs, "BLOCK_WORDS", 50)
    read = []

    def batches():
        for i in range(100):
            read.append(i)
            yield pa.RecordBatch.from_pydict({"text": ["one two three four five"] * 2, "lang": [f"language {i}"] * 2})
    blocks = collocations._blocks(batches())
    next(blocks)
    assert len(read) <= 6
    assert 1 + sum(1 for _ in blocks) >= 100
