"""Corpus operators against brute-force versions and exact round trips, on built rows."""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import zipfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelens.llm import (cleaning_rules, fingerprints, mixing, near_duplicates, packing, pseudonyms, quality_model,
                          token_counts, token_files, web_archives)
from carelens.llm.text_tokens import TextEncoder, tokenizer_file

PROSE = "The clinic opened early and every patient was seen by the same nurse before noon."
TEXTS = [
    PROSE, PROSE, PROSE.upper(), None, "", " \n\t ", "one", "one two", "it's  5.5% été, » !\n\n  end ",
    "word " * 3000, "x <|endoftext|> y", "İzmir. 日本 \U0001f600!", "\n".join([PROSE, PROSE, "Home | News | Help | About"]),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with nulls, repeats, long rows, and columns named like those the operators make."""
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, "kept", i) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "b", "kept", 0), (None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, size long")


@pytest.fixture(scope="module")
def nothing(spark, docs):
    return spark.createDataFrame([], docs.schema)


def texts_of(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


def ids_of(name, text, end):
    return np.array(Tokenizer.from_file(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids + [end], "<u4")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_whole_text_encoding(name):
    import pyarrow as pa

    got = TextEncoder(tokenizer_file(name)).encode(pa.array(TEXTS, pa.string()))
    assert [g.tolist() for g in got] == [ids_of(name, t, 0)[:-1].tolist() for t in TEXTS]


def test_near_duplicate_components(spark, docs, nothing):
    def simhash(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        ones = [sum(xxhash.xxh64_intdigest(s, 42) >> b & 1 for s in shingles) for b in range(64)]
        return sum(1 << b for b in range(64) if 2 * ones[b] > len(shingles))

    rows = near_duplicates.near_duplicate_groups(docs).collect()
    prints = {(d, t): simhash(t) for d, t in texts_of(docs)}
    assert Counter(r.fingerprint % 2 ** 64 for r in rows) == Counter(simhash(t) for _, t in texts_of(docs))
    for r in rows:
        near = [d for (d, _), p in prints.items() if d is not None and (p ^ r.fingerprint % 2 ** 64).bit_count() <= 3]
        assert r.component_id == min(near)
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.group for r in rows})
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_wide_keys_give_the_same_components(spark):
    """Groups too wide for one task's memory go through narrower keys and lose no link."""
    from carelens.llm.components import connected_components

    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2 ** 63, 4, dtype=np.int64)
    prints = {int(c) ^ sum(1 << int(b) for b in rng.choice(62, rng.integers(0, 4), replace=False)) for c in centres for _ in range(150)}
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = [set(map(tuple, connected_components(near_duplicates.fingerprint_links(table, 3, n)).collect())) for n in (10, 4096)]
    assert found[0] == found[1] and len(found[0]) > 400


def test_packing_places_every_piece(spark, docs, nothing):
    room = packing.Room(tokens=64, documents=4, attention=64 ** 2)
    name = tokenizer_file("word_bpe_49k.json")
    rows = packing.packed_documents(docs, name, room).collect()
    want = Counter()
    for doc, text in texts_of(docs):
        ids = ids_of("word_bpe_49k.json", text, packing.END_ID)
        want.update((doc, s, len(ids[s:s + 64]), zlib.crc32(ids[s:s + 64].tobytes())) for s in range(0, len(ids), 64))
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32) for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert len(parts) <= 4 and [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 64 and sum(n * n for _, n in parts) <= 64 ** 2
    assert packing.packed_documents(nothing, name).count() == 0


def test_token_files_round_trip(spark, docs, nothing, tmp_path):
    name = tokenizer_file("byte_bpe_50k.json")
    files = token_files.write_token_files(docs, name, str(tmp_path), file_ids=500)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert files.count() > 1 and [r.doc_id for r in rows] == sorted((d for d, _ in texts_of(docs)), key=lambda d: -1 if d is None else d)
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == Counter((d, ids_of("byte_bpe_50k.json", t, 2).tobytes()) for d, t in texts_of(docs))
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    assert token_files.write_token_files(nothing, name, str(tmp_path)).count() == 0


@pytest.mark.parametrize("top", [1, 300, 2 ** 20, 2 ** 32])
def test_packed_ids_of_every_width(top):
    ids = np.random.default_rng(1).integers(0, top, 70_001, dtype=np.uint32)
    by_rank, control, data = token_files.pack_ids(ids)
    assert (token_files.unpack_ids(by_rank, control, data, len(ids)) == ids).all()
    counts = Counter(ids.tolist())
    assert sorted(counts.values(), reverse=True) == [counts[i] for i in by_rank.tolist()]


def test_mix_follows_targets(spark, docs, nothing):
    built = spark.createDataFrame([(i, "w " * (i % 90), "abc"[i * i % 3]) for i in range(900)], "doc_id long, text string, source string")
    rows = mixing.words_taken(built, block_words=64).join(built.select("doc_id", "source"), "doc_id").collect()
    taken = defaultdict(int)
    for r in rows:
        taken[r.source, r.target] += r.taken
        assert r.taken <= 3 * r["size"]
    assert all(abs(n - target) <= 1 for (_, target), n in taken.items()) and abs(sum(taken.values()) - sum(r["size"] for r in rows)) <= 3
    again = mixing.words_taken(built, block_words=64).select("doc_id", "taken").collect()
    assert sorted(map(tuple, again)) == sorted((r.doc_id, r.taken) for r in rows)
    assert mixing.words_taken(docs).count() == docs.count() and mixing.words_taken(nothing).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_mixed_documents_are_interleaved(spark):
    built = spark.createDataFrame([(i, f"{i} " * 100, "abc"[i % 3]) for i in range(3000)], "doc_id long, text string, source string")
    rows = mixing.mixed_documents(built).collect()
    shares = lambda part: np.array([sum(r.source == s for r in part) / len(part) for s in "abc"])
    assert all(abs(shares(rows[i:i + 300]) - shares(rows)).max() < 0.1 for i in range(0, len(rows) - 299, 300))
    places = defaultdict(list)
    for i, r in enumerate(rows):
        places[r.doc_id].append(i)
    repeated = [p for p in places.values() if len(p) > 1]
    assert repeated and min(b - a for p in repeated for a, b in zip(p, p[1:])) > 300
    assert all((r.first_slot is None) == (r.taken == 0) for r in mixing.words_taken(built).collect())


def test_quality_counts(spark, docs, nothing):
    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often, lines = Counter(runs), [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        covered = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(5)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = cleaning_rules.with_quality(docs.select("doc_id", "text")).collect()
    assert all(tuple(r[n] for n in names) == counts(r.text) for r in rows)
    assert {r.kept for r in rows if r.text == PROSE} == {True} and not any(r.kept for r in rows if not r.text)
    cleaned = cleaning_rules.clean_documents(docs)
    assert cleaned.columns == docs.columns and cleaned.where("text like '%News%'").count() == 0
    assert cleaning_rules.clean_documents(nothing).count() == 0


def test_short_menu_lines_are_removed(spark):
    menus, others = ["Home | Login", "A > B > C", "News |"], ["• Milk", "> Yes.", "Oh, no!", "", "and/or"]
    table = spark.createDataFrame([(1, "\n".join([PROSE, *menus, *others])), (2, "\n".join(f"Item{i} | Page{i}" for i in range(9)))],
                                  "doc_id long, text string")
    first, second = cleaning_rules.with_quality(table).orderBy("doc_id").collect()
    assert first.cleaned_text.split("\n") == [PROSE, *others] and first.kept
    assert second.cleaned_text == "" and not second.kept and not second.base_failed


def test_punctuated_prose_stays(spark):
    prose = ["Well, yes. This, not that.", "\"No,\" she said, \"it's late.\"", "Oh, no. He, too, is in."]
    prose += ["今日は天気がいいので、「散歩に行こう」と彼は言った。", "“好的。”他说，“我们明天早上八点见面，可以吗？”", "قال: «نعم، سنذهب غدا؛ هل توافق؟» ثم خرج.",
              "x = {y: [1, 2], z: #3};", "    return [f(a[i], b) for i in range(n)]", "if (a != b && c) { d[i] += 1; }"]
    marks = ["wow!!! so... great???!!", "a, b, c, d, e, f, g, h.", "f(x)&&& y =%%% z### of*** it&&&", "$$$ *** buy now *** $$$"]
    table = spark.createDataFrame([(1, "\n".join([PROSE, *prose, *marks]))], "doc_id long, text string")
    assert cleaning_rules.with_quality(table).first().cleaned_text.split("\n") == [PROSE, *prose]


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data.
    text = "Card 4111 1111 1111 1111, born 1980-02-28, call +1 (415) 555-2671, from 10.1.2.3, ssn 123-45-6789, mail ann.b@site.org"
    table = spark.createDataFrame([(text,), ("again " + text,), ("card 4111111111111112, 1980-02-31, 999.1.1.1",), (None,), ("",)], "text string")
    first, second, invalid, null, empty = (r[0] for r in table.select(pseudonyms.pseudonymised(F.col("text"), "key")).collect())
    assert second == "again " + first and (null, empty) == (None, "") and invalid == "card 4111111111111112, 1980-02-31, 999.1.1.1"
    assert not any(v in first for v in ("4111", "1980-02-28", "555-2671", "10.1.2.3", "123-45-6789", "ann.b"))
    assert re.fullmatch(r"Card (\d{4} ){3}\d{4}, born \d{4}-\d\d-\d\d, call \+1 \(\d{3}\) \d{3}-\d{4}, from [\d.]+, ssn \d{3}-\d\d-\d{4}, mail \S+", first)


def test_dates_never_meet(spark):
    """All dates of 200 years in each written form, and with slashes in both orders."""
    days = spark.range(73_049).select(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).alias("day"))
    written = days.select(F.explode(F.array(*[F.date_format("day", shape) for shape in ("dd/MM/yyyy", "MM/dd/yyyy", "dd.MM.yyyy")])).alias("text")).distinct()
    moved = written.withColumn("new", pseudonyms.pseudonymised(F.col("text"), "key"))
    found = moved.agg(F.count("text"), F.count_distinct("new"), F.count_if(F.col("text") == F.col("new")),
                      F.count_if(F.col("new").rlike(r"^(1[3-9]|[23]\d)/") != F.col("text").rlike(r"^(1[3-9]|[23]\d)/"))).first()
    assert found[0] == found[1] == 2 * 73_049 + 44_249 and found[2] < 50 and found[3] == 0


def test_clashing_columns_keep_their_values(spark):
    names = ["cleaned_text", "kept", "_id", "_hash", "_no_id", "_copy", "row", "_place", "_places", "words", "text_hash", "n_words"]
    table = spark.createDataFrame([(i, PROSE + f" {i} " * (i + 20), "s", *[f"{n}{i}" for n in names]) for i in range(4)],
                                  "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    for step in (lambda t: cleaning_rules.clean_documents(t, cleaning_rules.Limits(max_repeated_percent=100)), near_duplicates.keep_one_of_each, mixing.mixed_documents):
        out = step(table)
        assert out.columns == table.columns and out.count() > 0
        assert all(r[n] == f"{n}{r.doc_id}" for r in out.collect() for n in names)


def test_copies_go_to_different_sequences(spark):
    pieces = spark.createDataFrame([(i % 40, 7, 10 + i % 5) for i in range(120)] + [(99, 7, 20)] * 2, "doc_id long, ids_crc32 long, length long").coalesce(1)
    for neighbours in (False, True):
        placed = packing.pack(pieces, packing.Room(tokens=100, documents=100, attention=100 ** 2), neighbours=neighbours)
        assert placed.groupBy("sequence_id", "doc_id").count().where("count > 1").count() == 0
        assert placed.count() == 122 and placed.select("sequence_id").distinct().count() <= 16  # 1,480 tokens fill 14.8


def test_cards_beside_other_numbers(spark):
    """Made-up cards: the neighbouring year, code and date stay, the card does not."""
    texts = ["4111 1111 1111 1111 2031", "4111-1111-1111-1111 123", "3782 822463 10005 12/31", "4111111111111111 5500000000000004"]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
             .select(pseudonyms.pseudonymised(F.col("text"), "key")).collect()]
    assert [f.split(" ")[-1] for f in found[:3]] == ["2031", "123", "12/31"]
    assert [re.sub(r"\d", "9", f) for f in found] == [re.sub(r"\d", "9", t) for t in texts]
    assert not any(part in f for f in found for part in ("4111", "822463", "5500"))


def test_permutation_is_one_to_one(spark):
    moved = spark.range(17 * 29).select(pseudonyms.permuted(F.col("id"), 17, 29, "key", "test")).collect()
    assert sorted(r[0] for r in moved) == list(range(17 * 29))


def test_fingerprints_add_up(spark):
    a, b = "First part.\n", "Second part!\n"
    fa, fb = fingerprints.fingerprint(a), fingerprints.fingerprint(b)
    assert (fingerprints.fingerprint(a + b) == fa + fb).all() and (fingerprints.fingerprint(b + a) - fb == fa).all()
    assert not fingerprints.fingerprint(None).any() and fingerprints.likeness(fa, fa) == 1.0
    long = "".join(f"Sentence number {i} stands here. " for i in range(200))
    assert 0.6 < fingerprints.likeness(fingerprints.fingerprint(long), fingerprints.fingerprint(long[:len(long) * 3 // 4])) < 1
    other = "\n".join(f"Line {i * i} of another text" for i in range(200))
    assert fingerprints.likeness(fingerprints.fingerprint(long), fingerprints.fingerprint(other)) < 0.3
    assert fingerprints.likeness(fingerprints.fingerprint(PROSE), fingerprints.fingerprint(PROSE[:60] + other[:20])) > 0.3
    row = spark.createDataFrame([(a, b)], "a string, b string").select(
        fingerprints.without_passages(fingerprints.with_passages(fingerprints.fingerprint_of("a"), fingerprints.fingerprint_of("b")),
                                      fingerprints.fingerprint_of("b"))).first()
    assert row[0] == fa.tobytes().hex()


def test_fingerprints_of_reordered_lines():
    of = fingerprints.fingerprint
    lines = ["A.", "B.", PROSE, f"{PROSE} {PROSE}", "no full stop", "- item", "...", "wait... what?! yes", "x" * 24, "x" * 25]
    for end in ("\n", "\r\n", "\n\n", " \n\t"):
        text = end.join(lines)
        assert (of(text) == of(end.join(reversed(lines)))).all() and (of(text) == of(f"  {text}{end}")).all()
        assert all((of(text) - of(line) == of(end.join(x for x in lines if x != line))).all() for line in lines)
    assert (of("One. Two.") != of("Two. One.")).any()  # order within a paragraph counts
    assert (of("A.\n" * 2 ** 16) != of("")).any() and (of("A.\n" * 2 ** 15) != of("B.\n" * 2 ** 15)).any()
    assert not of(" \n ").any() and (of("A.\nB.") != of("A.\nC.")).any()


def test_token_counts_after_edits(spark, docs):
    name = tokenizer_file("byte_bpe_50k.json")
    edits = [(3, 4, "'s "), (0, 0, "New start"), (10 ** 6, 5, " end"), (700, 900, "")]
    counted = token_counts.count_tokens(docs, name).withColumn("edits", F.array(*[
        F.struct(F.lit(s).alias("start"), F.lit(n).alias("length"), F.lit(r).alias("replacement")) for s, n, r in edits]))
    edited = token_counts.recount_edited(counted, name)
    again = token_counts.recount_edited(edited.withColumn("edits", F.array(F.struct(
        F.lit(5).alias("start"), F.lit(2).alias("length"), F.lit("-x ").alias("replacement")))), name)
    for once, twice in zip(edited.collect(), again.collect()):
        for row in (once, twice):
            assert row.n_tokens == len(ids_of("byte_bpe_50k.json", row.text, 0)) - 1 == sum(row.segment_tokens)
            assert sum(row.segment_chars) == len(row.text)
        assert twice.old_tokens == once.n_tokens and twice.text == once.text[:5] + "-x " + once.text[7:]
    assert token_counts.recount_edited(counted.limit(0), name).count() == 0
    assert counted.where("text is null and n_tokens <> 0").count() == 0


def test_records_of_other_origin():
    """A crawl's records as other tools write them, made up for the test."""
    import base64

    body = b"<p>hello</p>"
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + body
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()

    def record(kind, block, *more):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:1-2>", f"content-length:{len(block)}", *more]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    assert web_archives.parse_record(record("warcinfo", b"software: x")) is None
    found = web_archives.parse_record(record("response", http, f"WARC-Payload-Digest: sha1:{digest}", "WARC-Target-URI: http://a"))
    assert (found["payload"], found["page_id"], found["record_id"]) == (body, None, "<urn:uuid:1-2>")
    assert found["payload_digest"] == hashlib.sha256(body).hexdigest() and found["payload_bytes"] == len(body)
    assert web_archives.parse_record(record("response", http))["payload"] == body
    revisit = web_archives.parse_record(record("revisit", b"", f"WARC-Payload-Digest: sha1:{digest}", "WARC-Refers-To: <urn:uuid:9>"))
    assert revisit["payload_digest"] == hashlib.sha1(body).hexdigest() and revisit["payload_bytes"] is revisit["payload"] is None
    with pytest.raises(ValueError):
        web_archives.parse_record(record("response", http + b"!", f"WARC-Payload-Digest: sha1:{digest}"))


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "same words " * 20
    rows = [(5, "http://a", page), (3, "http://b", page), (9, None, page), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (3, "http://b", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = web_archives.read_packages(web_archives.write_packages(pages, str(tmp_path), package_bytes=600)).collect()
    want = Counter((i, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(), "revisit" if i in (5, 9) else "response",
                    3 if i in (5, 9) else None) for i, _, h in rows)
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found) == want
    assert web_archives.read_packages(web_archives.write_packages(pages.limit(0), str(tmp_path))).count() == 0


def test_packages_with_several_members(spark, tmp_path):
    def member(pages):
        return [gzip.compress(web_archives.warc_record(p, "u", b"page %d" % p, hashlib.sha256(b"page %d" % p).hexdigest(), None)) for p in pages]

    indexed, plain = member(range(3)), member(range(3, 9))
    index = [json.dumps({"offset": sum(map(len, indexed[:i])), "length": len(r)}) for i, r in enumerate(indexed)]
    with zipfile.ZipFile(tmp_path / "several.zip", "w") as archive:
        archive.writestr("archive/first.warc.gz", b"".join(indexed))
        archive.writestr("archive/first.warc.gz.index.jsonl", "\n".join(index))
        archive.writestr("archive/second.warc.gz", b"".join(plain))
    found = web_archives.read_packages(spark.createDataFrame([(str(tmp_path / "several.zip"),)], "path string")).collect()
    assert sorted((r.page_id, bytes(r.payload)) for r in found) == [(p, b"page %d" % p) for p in range(9)]


def test_quality_model_on_unseen_rows(spark, nothing):
    """Made-up texts: prose, and the same words shouted."""
    rng = np.random.default_rng(2)
    words = np.array(PROSE.lower().strip(".").split())
    prose = [" ".join(rng.choice(words, 40)) + "." for _ in range(300)]
    rows = [(i, t if i % 3 else t.upper().replace(" ", "!! "), int(i % 3 > 0)) for i, t in enumerate(prose)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    measured = quality_model.with_statistics(table).join(table.select("doc_id", "label"), "doc_id")
    model = quality_model.fit(measured.where("doc_id < 200"))
    scores = quality_model.scored(measured.where("doc_id >= 200"), model).collect()
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 3 > 0) for r in scores]) > 0.95
    untaught = quality_model.fit(measured.limit(0))
    assert all(0 <= r.score <= 1 for r in quality_model.scored(measured, untaught).collect())
    assert quality_model.with_statistics(nothing).count() == 0
