"""Encoding, files, packing, language, URL rules and archive records."""

import json
import time
import zlib

import numpy as np
import pytest

from dockwise.llm import archive, language, packing, token_files, url_rules
from dockwise.llm.tokens import WordEncoder, tokenizer_file

TEXTS = [None, "", "one", "a  b\n\n c\t d ", "héllo wörld! <|endoftext|> x", "tail\n\n\n", "\x1c!a\xa0 b",
         "lorem ipsum dolor " * 900]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_like_whole_texts(name):
    from tokenizers import Tokenizer

    whole, encoder = Tokenizer.from_file(tokenizer_file(name)), WordEncoder(tokenizer_file(name))
    rng = np.random.default_rng(1)
    odd = ["".join(rng.choice(list(" \n\t\x1c\u3000ab!é<1'sS"), 30)) for _ in range(1500)]
    for text in [*TEXTS, *odd]:
        assert encoder.encode(text).tolist() == whole.encode(text or "", add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_of_several_texts_are_encoded_together_and_once_for_all_marks(name):
    from tokenizers import Tokenizer

    whole, encoder = Tokenizer.from_file(tokenizer_file(name)), WordEncoder(tokenizer_file(name))
    rng = np.random.default_rng(3)
    letters = list("aSßéÉİıŉǅſΩжЖ\u0301'.,#_9 \n")
    texts = ["".join(rng.choice(letters, 40)) for _ in range(1500)]
    for text, ids in zip(texts, encoder.encode_all(texts), strict=True):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)
    encoder, calls = WordEncoder(tokenizer_file(name)), []
    encode = encoder._encode_pieces
    encoder._encode_pieces = lambda pieces: calls.append(len(pieces)) or encode(pieces)
    assert len(list(encoder.encode_all(f"x7 word{mark} other{mark}" for mark in ["", *"!,.;:?"]))) == 7
    assert sum(calls) <= 1 + 6  # `x7` and the marks


def test_token_files_round_trip(spark, scratch):
    docs = spark.createDataFrame([(7 - i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    index = token_files.write_token_files(docs, scratch, tokenizer_file("byte_bpe_50k.json"), 0)
    encoder, start = WordEncoder(tokenizer_file("byte_bpe_50k.json")), 0
    rows = {r.doc_id: r for r in token_files.read_token_files(index).collect()}
    for doc_id, text in sorted((7 - i, t) for i, t in enumerate(TEXTS)):
        ids = np.append(encoder.encode(text), 0).astype("<u4")
        row = rows[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(
        docs.limit(0), f"{scratch}/none", tokenizer_file("byte_bpe_50k.json"), 0)).count() == 0


def test_sequences_and_masks(scratch):
    path = f"{scratch}/x/tokens.arrow"
    writer = token_files.TokenFileWriter(path, np.dtype("<u2"), length=8, sequences=3)
    ids = np.arange(1, 102, dtype=np.uint16)
    for part in np.split(ids, [5, 60, 61]):
        writer.append(part)
    writer.close()
    file = token_files.TokenFile(path)
    assert len(file) == 13
    tokens, mask = file.sequence(12)
    assert tokens.tolist() == [97, 98, 99, 100, 101, 0, 0, 0] and mask.to_pylist() == [True] * 5 + [False] * 3
    assert file.run(20, 60).tolist() == ids[20:80].tolist()


def test_plan_is_best_fit():
    rng = np.random.default_rng(2)
    for _ in range(30):
        lengths = sorted(rng.integers(1, 41, 200).tolist(), reverse=True)
        free: list[int] = []
        for length in lengths:
            fit = min((f for f in free if f >= length), default=None)
            if fit is None:
                free.append(40 - length)
            else:
                free[free.index(fit)] -= length
        plan = packing.plan_slots({n: lengths.count(n) for n in set(lengths)}, 40)
        used = {}
        for row in plan.itertuples():
            count = lengths.count(row.length)
            after = plan[(plan.length == row.length) & (plan["rank"] > row.rank)]["rank"].min()
            for i in range(int(after if after == after else count) - row.rank):
                used.setdefault(row.sequence + i // row.each, []).append((row.offset + i % row.each * row.length, row.length))
        assert len(used) == len(free)
        for places in used.values():
            at = 0
            for offset, length in sorted(places):
                assert offset == at
                at += length
            assert at <= 40


def test_packing_fills_sequences_without_gaps(spark):
    docs = spark.createDataFrame([(i % 40, t) for i, t in enumerate(TEXTS * 12)], "doc_id long, text string")
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), 1, capacity=64)
    rows = packing.pack(pieces, 64, ranked_together=5).toPandas()
    assert len(rows) == pieces.count()
    for _, one in rows.sort_values("offset").groupby("sequence_id"):
        assert (one["length"].cumsum() - one["length"] == one["offset"]).all() and one["length"].sum() <= 64


def test_packing_does_not_move_the_pieces(spark):
    """Token ids are the bulk of the data, so pieces get their places where they are."""
    pieces = spark.range(0, 300, 1, 3).selectExpr("id", "id % 7 + 1 as length", "cast(cast(id as string) as binary) as ids")
    packed = packing.pack(pieces, 16)
    plan = packed._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "Sort" not in plan
    rows = packed.toPandas()
    assert sorted(rows["id"]) == list(range(300))
    assert rows["sequence_id"].nunique() == -(-rows["length"].sum() // 16)
    for _, one in rows.sort_values("offset").groupby("sequence_id"):
        assert (one["length"].cumsum() - one["length"] == one["offset"]).all() and one["length"].sum() <= 16


def test_language_slopes_and_accuracy(spark):
    rng = np.random.default_rng(0)
    words = {"aa": ["the", "and", "with", "that"], "bb": ["der", "und", "mit", "dass"], "cc": ["les", "et", "avec", "que"]}
    rows = [(i, " ".join(rng.choice(words[lang], 40)), lang) for i, lang in enumerate(list(words) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.train_network(docs.filter("doc_id < 90"))
    odd = spark.createDataFrame([(900, None, None), (901, "12 !?", None)], docs.schema)
    out = {r.doc_id: r for r in language.predict_languages(docs.filter("doc_id >= 90").union(odd), network).collect()}
    assert all(out[i].lang_pred == lang and 0 <= out[i].score <= 1 for i, _, lang in rows[90:])
    assert out[900].lang_pred == out[901].lang_pred == "und"
    assert language.train_network(docs.limit(0)) is None


def test_url_parts_and_rules(spark):
    urls = {None: ("", "", None), "no-scheme.net/x": ("", "", None), "http://A.Net/x?y": ("a.net", "/x", "net/"),
            "https://example.net/en/1": ("example.net", "/en/1", "example.net/en/"), "http://x.net": ("x.net", "", None),
            "http://notnet/": ("notnet", "/", None), "ftp://b.org/fr/a://c#d": ("b.org", "/fr/a://c", "org/fr/")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    rows = url_rules.judge_urls(pages, url_rules.LISTED).orderBy("row.page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows] == list(urls.values())
    assert url_rules.judge_urls(pages.limit(0), url_rules.LISTED).count() == 0


def test_mined_rules_judge_other_urls(spark):
    urls = [f"http://spam{i}.net/casino/{i}" for i in range(30)] + [f"http://a.org/fr/news{i}x" for i in range(30)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*urls, "http://other.com/casino/"])], "page_id long, url string")
    rows = url_rules.judge_urls(pages, url_rules.LISTED).filter("rule is null").collect()
    assert [(r.host, r.verdict, r.confidence) for r in rows] == [("other.com", "block", 1.0)]


def test_archive_records_can_be_parsed_again():
    page = ('<html lang="en"><head><title>A &amp; B</title><style>p{}</style></head><body><p>One<b>two</b></p>'
            '<!-- x --><script>no()</script><a href="/next">next &lt;</a></body></html>')
    metadata, text = archive.derived_records("<urn:uuid:1>", "http://x.example/a\r\nb", "2024-01-01T00:00:00Z", page, 200, "text/html")
    assert text[7] == "Onetwo\nnext <"
    assert "title: A & B\r\n" in metadata[7] and "outlink: http://x.example/next a/@href\r\n" in metadata[7]
    for record in (metadata, text):
        head, _, block = record[8].partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert fields["WARC-Refers-To"] == "<urn:uuid:1>" and fields["WARC-Source-Payload-Digest"] == archive.digest(page.encode())
        assert block[int(fields["Content-Length"]):] == b"\r\n\r\n"
        assert archive.digest(block[:-4]) == fields["WARC-Block-Digest"]
    assert json.dumps(list(archive.derived_records("<a>", None, "d", None, None, None))[1][7]) == '""'


def test_pages_are_read_in_one_pass():
    page = ("<html lang='de'><head><title>A &amp; B</title><link href=/s.css><body><p title='x > y'>one<td>two</td><td>three"
            "<script>if (a < b) '</p>'</script><!-- <a href=no> --><a class=c href='/d'>four</a><svg><a href=no>x</a></svg> five")
    found = archive.read_page(page)
    assert found == ("one two three four five", "A & B", "de", [("a", "href", "/d")])
    assert archive.read_page("") == ("", None, None, [])
    for text in ("<svg>", '<a "', "<!--", "<a href='", "<", "<title>", "<td", "&"):  # never closed
        started = time.process_time()
        archive.read_page(text * (1_000_000 // len(text)))
        assert time.process_time() - started < 1


def test_records_of_stored_pages(spark, tmp_path):
    rows = [(1, "http://a.example/", "<p>x</p>"), (1, "http://a.example/", "<p>x</p>"), (2, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = archive.page_records(spark, str(tmp_path)).collect()
    assert sorted((r.page_id, r.warc_type, r.content) for r in found) == [
        (1, "conversion", "x")] * 2 + [(1, "metadata", "")] * 2 + [(2, "conversion", ""), (2, "metadata", "")]
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/none/pages.parquet")
    assert archive.page_records(spark, f"{tmp_path}/none").count() == 0


def test_hadoop_names_of_object_stores_are_understood(monkeypatch):
    from types import SimpleNamespace

    from dockwise.llm import token_files

    monkeypatch.setattr(token_files, "fs", SimpleNamespace(FileSystem=SimpleNamespace(from_uri=lambda uri: uri)))
    assert token_files._place("s3a://bucket/folder") == "s3://bucket/folder"
    assert token_files._place("hdfs://host/folder") == "hdfs://host/folder"
