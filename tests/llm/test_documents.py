"""Corpus operators on small made-up rows, against plain statements of their results."""

import re
from collections import Counter

import numpy as np
import pytest

from dockwise.llm import components, decontamination, quality, simhash, surrogates

PROSE = " ".join(f"word{i} follows" for i in range(60)) + "."
SCHEMA = "doc_id long, text string, n_words string, row string"


def table(spark, texts, first=0):
    """Documents with two further columns whose names operators use themselves."""
    return spark.createDataFrame([(first + i, text, "own", None) for i, text in enumerate(texts)], SCHEMA)


def test_quality_counts_match_a_plain_count(spark):
    texts = [None, "", " \n\t", "a b a b a b a", PROSE, PROSE + "\n" + PROSE, "x y z\nx y z\n\nx y z", "# $ a|b\x0bc <d>",
             "ein ü 字 \x1cq", "a b c d a b c " * 40]
    rows = quality.judge_documents(table(spark, texts)).orderBy("row.doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered)), text


def test_cleaning_removes_lines_and_keeps_columns(spark):
    menu = "Home | News | Sport | Contact"
    docs = table(spark, [PROSE + "\n" + menu, menu + "\n" + PROSE[:40], None])
    kept = quality.clean_documents(docs)
    assert kept.columns == docs.columns
    assert [(r.doc_id, r.text, r.n_words) for r in kept.collect()] == [(0, PROSE, "own")]
    assert quality.clean_documents(docs.limit(0)).count() == 0


def test_fingerprint_groups_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    texts = [None, "", "one two"] + [" ".join(f"w{rng.integers(60)}" for _ in range(80)) for _ in range(30)]
    texts += [t + " end" for t in texts[3:20]] + texts[3:6]
    rows = simhash.near_duplicate_groups(table(spark, texts, 10)).orderBy("doc_id").collect()
    prints = [r.fingerprint & (1 << 64) - 1 for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= simhash.MAX_BITS:
                    group[i] = group[j] = min(group[i], group[j])
    assert [r.component_id for r in rows] == [10 + g for g in group]


def test_links_of_a_hot_node_are_split(spark):
    tight = {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
             "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {key: spark.conf.get(key, None) for key in tight}
    try:
        for key, value in tight.items():
            spark.conf.set(key, value)
        # Made-up links: one node has nine in ten of them.
        links = spark.range(40_000, numPartitions=8).selectExpr("id + 10 as b", "if(id % 10 > 0, 1, id) as a")
        star = components._large_star(links)
        assert star.count() > 0
        star.collect()
        assert "skew=true" in star._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_large_buckets_give_the_same_groups(spark):
    rng = np.random.default_rng(6)
    start = int(rng.integers(1 << 62))
    prints = {start} | {start ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 62, (60, 2))}
    df = spark.createDataFrame([(p,) for p in prints], "fp long")
    nodes = {}
    for limit in (1, 1000):
        parent = {p: p for p in prints}
        def find(x, parent=parent):
            while parent[x] != x:
                x = parent[x]
            return x
        for r in simhash.fingerprint_links(df, 2, limit).collect():
            assert (r.x ^ r.y).bit_count() <= 2
            parent[max(find(r.x), find(r.y))] = min(find(r.x), find(r.y))
        nodes[limit] = {p: find(p) for p in prints}
    assert nodes[1] == nodes[1000]


def test_one_row_of_each_group_stays(spark):
    texts = [" ".join(f"{x}{i}" for i in range(60)) for x in "abcd"]
    rows = [(5, texts[0]), (5, texts[0]), (None, texts[0]), (3, texts[1]), (3, texts[2]), (None, texts[3]),
            (None, texts[3]), (9, texts[1])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=lambda r: r[1]) == [
        (5, texts[0]), (3, texts[1]), (3, texts[2]), (None, texts[3])]


def test_benchmark_passages_are_found_with_edits(spark):
    rng = np.random.default_rng(7)
    def prose(n):
        return " ".join("".join(rng.choice(list("abcdefghij"), 6)) for _ in range(n))
    item, other = prose(40), prose(40)
    edited = item[:70] + "XY" + item[71:150] + item[152:]
    docs = table(spark, [prose(50) + " " + item, prose(9) + "\n" + edited.upper(), prose(80), None, "", item[:30]])
    bench = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, bench).collect()}
    assert found == {(0, 1), (1, 1)}
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, bench).orderBy("doc_id").collect()] == [2, 3, 4, 5]
    assert decontamination.drop_contaminated(docs, bench.limit(0)).count() == 6


def test_excerpts_from_any_place_are_found():
    rng = np.random.default_rng(11)
    item, around = ("".join(rng.choice(list("abcdefghij"), n)) for n in (433, 300))
    index = decontamination.index_pieces([(1, item)])
    length = decontamination.PIECE + decontamination.PIECE_STEP - 1
    for start in range(len(item) - length + 1):
        text = around[:150 + start % 7] + item[start:start + length] + around[160:]
        assert 1 in decontamination.find_pieces(text, index), start


def test_short_benchmark_texts_match_as_whole_words():
    index = decontamination.index_pieces([(1, "What is 7 times 8? 56."), (2, "yes  it is"), (3, ""), (4, "a dozen words")])
    found = {text: set(decontamination.find_pieces(text, index)) for text in (
        "What is 7 times 8? 56.", f"{PROSE} what is 7\ntimes 8? 56. {PROSE}", "What is 7 times 8? 560 or so",
        "Yes it is", "yes it is so", "some a dozen words", "a dozen wordsmiths", "", PROSE)}
    assert list(found.values()) == [{1}, {1}, set(), {2}, set(), {4}, set(), set(), set()]


def test_fewest_edits_matches_the_full_table():
    rng = np.random.default_rng(8)
    for _ in range(60):
        piece, region = rng.integers(0, 3, 12).astype(np.uint32), rng.integers(0, 3, 18).astype(np.uint32)
        row = [0] * (len(region) + 1)
        for i, a in enumerate(piece, 1):
            new = [i]
            for j, b in enumerate(region, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        assert decontamination.fewest_edits(piece, region, 30) == min(row)


def test_surrogates_are_consistent_and_keep_their_form(spark):
    """All personal data here is made up for the test."""
    a = 'Write to Frau Anna Schmidt, anna.s@mail.example.org or +49 (030) 555-1234. token = "aa11bb22cc33dd44"'
    b = "Frau Schmidt and Mr John Miller at 10.1.2.3 paid with 4111 1111 1111 1111; anna.s@mail.example.org."
    clean = "Nothing here, version 1.2 of 2024-01-02 for 100 people."
    docs = table(spark, [a, b, clean, None, "", a])
    rows = surrogates.replace_personal_data(docs, b"test key").orderBy("doc_id").collect()
    assert surrogates.replace_personal_data(docs, b"test key").columns == docs.columns
    assert [r.text for r in rows[2:5]] == [clean, None, ""] and rows[5].text == rows[0].text
    for gone in ("Anna", "Schmidt", "anna.s", "555-1234", "aa11bb22cc33dd44"):
        assert gone not in rows[0].text
    surname = re.search(r"Frau \w+ina (\w+),", rows[0].text)[1]
    assert f"Frau {surname} and Mr " in rows[1].text
    assert re.search(r"at (\d{1,3}\.){3}\d{1,3} paid with \d{4} \d{4} \d{4} \d{4};", rows[1].text)
    mail = re.search(r"\S+@\S+\.com", rows[0].text)[0]
    assert mail in rows[1].text


def test_clashing_surrogates_are_derived_anew(spark):
    values = spark.createDataFrame([(f"{i:02d}", "phone") for i in range(0, 90, 2)], "value string, kind string")
    rows = surrogates.assign_surrogates(values, b"k").collect()
    assert len({r.surrogate for r in rows}) == len(rows) == 45
    assert not {r.surrogate for r in rows} & {r.value for r in rows}


def test_personal_data_is_replaced_whole(spark):
    """All numbers and secrets here are made up for the test."""
    phones = ["+1 (415) 555-2671", "+14155552671", "+33 6 12 34 56 78", "06 12 34 56 78", "+49 (030) 555-1234"]
    secret = "eyJ" + "aB3_-x." * 60
    docs = table(spark, [f"Call {phone}, please." for phone in phones] + [f'token = "{secret}"'])
    texts = [r.text for r in surrogates.replace_personal_data(docs, b"k").orderBy("doc_id").collect()]
    for phone, text in zip(phones, texts, strict=False):
        form = re.sub(r"\d", "#", phone)
        assert re.sub(r"\d", "#", text) == f"Call {form}, please." and phone[-8:] not in text
    assert len(texts[-1]) == len(secret) + 10
    assert not any(secret[at:at + 14] in texts[-1] for at in range(len(secret) - 13))


def test_every_value_gets_a_surrogate(spark):
    """All values here are made up for the test."""
    secrets = ["********", "!?!?!?!?", "密码密码密码密码", "Արմեն"]
    names = [(a + b, "surname") for a in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" for b in "abcdefghijklmnopqrstuvwxyz"]
    values = spark.createDataFrame([(s, "secret") for s in secrets] + names, "value string, kind string")
    given = {r.value: r.surrogate for r in surrogates.assign_surrogates(values, b"k").collect()}
    assert len(given) == len(set(given.values())) == len(secrets) + len(names)
    assert [value for value, surrogate in given.items() if value == surrogate] == ["********"]
    assert not set("".join(secrets[1:])) & set(given[secrets[1]] + given[secrets[2]] + given[secrets[3]])


def test_each_row_is_decontaminated_by_its_own_text(spark):
    item = " ".join(f"item{i}" for i in range(30))
    rows = [(None, item, "a", None), (None, PROSE, "b", None), (7, f"{PROSE} {item}", "c", None), (7, PROSE, "d", None)]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontamination.drop_contaminated(spark.createDataFrame(rows, SCHEMA), benchmark)
    assert kept.columns == ["doc_id", "text", "n_words", "row"]
    assert sorted(r.n_words for r in kept.collect()) == ["b", "d"]


def test_personal_data_in_many_forms(spark):
    """All names, numbers and secrets here are made up."""
    private = {
        "Mr John Miller came. Miller's hat fell and John waved.": ["John", "Miller"], "Mr McDonald": ["McDonald", "Donald"],
        "Dr O'Neil": ["Neil"], "Mr. J. Smith": ["Smith"], "Mrs van Dyke": ["Dyke"], "password: hunter2222": ["hunter2222"],
        "api_key=ABCDEF123456789": ["ABCDEF123456789"], "to DE89 3704 0044 0532 0130 00 now": ["3704 0044"],
        "number 078-05-1120": ["078-05-1120"], "host 2001:db8:85a3::8a2e:370:7334": ["85a3", "7334"],
        "call +1 (415) 555-2671": ["555-2671"], "card 4111 1111 1111 1111": ["1111 1111"],
    }
    plain = ["The years 1990 2000 2010", "The key: important things", "Miller time at 10:20:30"]
    texts = [*private, *plain]
    found = {r.doc_id: r.text for r in surrogates.replace_personal_data(table(spark, texts), b"key").collect()}
    for i, (text, values) in enumerate(private.items()):
        assert not [v for v in values if v in found[i]], (text, found[i])
    assert [found[len(private) + i] for i in range(len(plain))] == plain
    given, surname = found[0].split(" ")[1:3]
    assert found[0] == f"Mr {given} {surname} came. {surname}'s hat fell and {given} waved."
    assert found[4].startswith("Mrs van ") and found[3].startswith("Mr. J. ")
    digits = [int(c) for c in found[11] if c.isdigit()][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


@pytest.mark.parametrize("function", [simhash.drop_near_duplicates, quality.clean_documents,
                                      lambda d: surrogates.replace_personal_data(d, b"k")])
def test_empty_tables(spark, function):
    assert function(table(spark, [])).count() == 0
