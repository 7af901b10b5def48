"""The corpus operators against brute force, on small texts that are made up for these tests."""

import base64
import collections
import gzip
import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import (archives, boosting, chat, decontamination, licenses, line_dedup, near_duplicates, packing,
                          passage_dedup, personal_data, quality)

SCHEMA = "doc_id long, text string, n_words string, owner string, _part string"  # extra columns with names in use inside
RNG = np.random.default_rng(5)
WORDS = ["alder", "brook", "cedar", "delta", "ember", "fjord", "grove", "heron", "islet", "jetty", "knoll", "ledge"]


def prose(n: int) -> str:
    return " ".join(f"{a}{b}" for a, b in zip(RNG.choice(WORDS, n), RNG.integers(0, 90, n)))


def edited(text: str, every: int) -> str:
    words = text.split()
    words[every // 2::every] = ["changed"] * len(words[every // 2::every])
    return " ".join(words)


LONG, PASSAGE, ITEM = prose(400), prose(70), prose(25)
TEXTS = {
    0: None, 1: "", 2: " \n\t\n", 3: LONG, 4: LONG, 5: edited(LONG, 60), 6: edited(LONG, 4), 7: f"{prose(90)} {PASSAGE} {prose(30)}",
    8: f"{PASSAGE} {prose(40)}", 9: f"{prose(20)}\n Shared closing LINE \n{prose(20)}\n", 10: "shared closing line\nshort\nshort\r",
    11: "short", 12: f"{prose(300)} {ITEM} {prose(300)}", 13: "again and again and again it goes " * 8, 14: prose(30000), 15: "é ñ ü\u0085x",
}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in TEXTS.items()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, n=5):
    w = words(text)
    return collections.Counter(tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))) if w else collections.Counter()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_quality_counts(docs, nothing):
    for row in quality.quality_statistics(docs).collect():
        text, w = TEXTS[row.doc_id] or "", words(TEXTS[row.doc_id])
        grams = collections.Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        inside = {i + j for i in range(len(w) - 4) if grams[tuple(w[i:i + 5])] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if words(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == \
               (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(inside))
        assert row.base_failed == (len(w) < 10 or 100 * len(inside) > 20 * len(w))
    kept = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert {3, 4, 5, 14} <= kept and not kept & {0, 1, 2, 13}
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.quality_statistics(nothing).count() == 0


def test_short_repetitions_are_rejected():
    # Texts made up for this test; the hard rule on 5-word sequences passes all of them.
    fresh = lambda a, b: " ".join(f"{WORDS[i % 12]}{i}" for i in range(a, b))
    said = lambda times: " ".join(w for word in WORDS for w in [word] * times)
    between = lambda phrase: " ".join(f"{phrase} {word}" for word in fresh(0, 30).split())
    passage = fresh(300, 316)
    bad = [said(2), said(4), between("buy now"), between("click here today"),
           f"{passage} {fresh(100, 180)} {passage} {fresh(200, 270)}"]
    good = [said(1), fresh(0, 3000), f"{fresh(0, 40)} had had {fresh(50, 90)}",
            " ".join(f"{word} of the" for word in fresh(0, 9).split()) + " " + fresh(10, 60)]
    found = quality.measure(pa.array(bad + good))
    assert not any(found.column("base_failed").to_pylist())
    assert found.column("kept").to_pylist() == [False] * len(bad) + [True] * len(good)


def test_repeated_lines(docs, nothing):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()
    owner = {}
    for doc in sorted(TEXTS):
        for line in (TEXTS[doc] or "").split("\n"):
            owner.setdefault(key(line), doc)
    cleaned = line_dedup.drop_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    for row in cleaned.collect():
        lines = (TEXTS[row.doc_id] or "").split("\n")
        assert row.text == "\n".join(x for x in lines if len(key(x)) < 10 or owner[key(x)] == row.doc_id)
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_near_duplicates(docs, nothing, spark):
    sets = {doc: shingles(text) for doc, text in TEXTS.items()}
    group = {doc: doc for doc in TEXTS}
    for a in sorted(TEXTS):
        for b in sorted(TEXTS):
            both = sum((sets[a] & sets[b]).values())
            if a < b and (words(TEXTS[a]) == words(TEXTS[b]) or both >= 0.8 * (sum(sets[a].values()) + sum(sets[b].values()) - both)):
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == group
    assert {r.doc_id for r in near_duplicates.keep_first_copies(docs).collect()} == set(group.values())
    assert near_duplicates.near_duplicate_classes(nothing).count() == 0


def test_members_that_are_like_each_other_but_not_like_their_leader(spark):
    words_ = LONG.split()
    first, second = words_.copy(), words_.copy()
    for i in range(10, 150, 14):
        first[i] = second[i] = f"other{i}"
    second[300] = "once"
    rows = [(1, LONG), (2, " ".join(first)), (3, " ".join(second))]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {1: 1, 2: 2, 3: 2}


def test_compared_pairs_grow_with_a_group_and_not_with_its_square(spark, monkeypatch):
    compared, compare = [], near_duplicates._compared
    monkeypatch.setattr(near_duplicates, "_compared", lambda pairs, sets: compared.append(pairs.count()) or compare(pairs, sets))
    totals = []
    for size in (150, 300):
        rows, rng, base = [], np.random.default_rng(7), [f"w{i}" for i in range(300)]
        for doc in range(size):  # pairs are similar by 0.73 to 1
            own = base.copy()
            for place in rng.integers(0, 40, 5):
                own[place * 7] = f"v{place}-{rng.integers(0, 3)}"
            rows.append((doc, " ".join(own)))
        compared.clear()
        classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(
            spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        totals.append(sum(compared))
        sets, group = [shingles(text) for _, text in rows], list(range(size))
        for b in range(size):
            for a in range(b):
                if group[a] != group[b] and 1.8 * sum((sets[a] & sets[b]).values()) >= 0.8 * (len(sets[a]) + len(sets[b])):
                    group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
        assert classes == dict(enumerate(group))
    assert totals[1] < 3 * totals[0]


def test_benchmark_items(docs, nothing, spark):
    items = spark.createDataFrame([(1, ITEM.upper()), (2, prose(25)), (3, None), (4, ""), (None, ITEM), (5, "short")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, items).collect()}
    assert found == {(12, 1), (10, 5), (11, 5)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == set(TEXTS) - {12}
    assert decontamination.contained_items(nothing, items).count() == 0


def test_benchmark_items_against_brute_force(spark):
    # Texts made up for this test: items of many lengths, some with changed words, inside longer texts.
    split = lambda text: re.findall(r"[a-z0-9]+|[\u4e00-\u9fff]", text.lower())
    items = {i: prose(int(n)) for i, n in enumerate([1, 2, 3, 4, 5, 6, 9, 15, 40, 120, 300])}
    items |= {50: "東京の首都は何ですか。答えは東京です", 51: "北京"}
    texts = {}
    for i, item in items.items():
        texts[len(texts)] = f"{prose(50)} {item} {prose(200)}"
        texts[len(texts)] = f"{prose(9)}, {edited(item, 30)}! {prose(9)}"
        texts[len(texts)] = f"{prose(9)} {edited(item, 12)} {prose(900)}"
    texts[len(texts)] = "昨日、" + items[50] + "と書いた。" + items[51]
    wanted = set()
    for doc, text in texts.items():
        for i, item in items.items():
            n = min(5, len(split(item)))
            grams = lambda words: {tuple(words[k:k + n]) for k in range(len(words) - n + 1)}
            if len(grams(split(item)) & grams(split(text))) >= 0.8 * len(grams(split(item))):
                wanted.add((doc, i))
    frame = lambda rows, name: spark.createDataFrame(list(rows.items()), f"{name} long, text string")
    found = decontamination.contained_items(frame(texts, "doc_id"), frame(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == wanted and len(wanted) > 20


def test_repeated_passages(docs, nothing):
    owner = {}
    for doc in sorted(TEXTS):
        w = words(TEXTS[doc])
        for i in range(len(w) - 49):
            owner.setdefault(tuple(w[i:i + 50]), doc)
    for row in passage_dedup.drop_repeated_passages(docs).collect():
        w = words(TEXTS[row.doc_id])
        gone = {i + j for i in range(len(w) - 49) if owner[tuple(w[i:i + 50])] < row.doc_id for j in range(50)}
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert row.text == " ".join(x for i, x in enumerate(w) if i not in gone)
    assert passage_dedup.drop_repeated_passages(nothing).count() == 0


def test_packing_round_trip(docs, nothing):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    rows, sequences = packing.pack_documents(docs).collect(), collections.defaultdict(list)
    assert {r.doc_id for r in rows} == set(TEXTS)
    for r in rows:
        ids = np.array([*tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert r.ids == ids[r.start:r.start + 4096].tolist()
        assert r.start == r.piece * 4096 and r.ids_crc32 == zlib.crc32(ids[r.start:r.start + 4096].tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(own))])
        assert [at for at, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 4096
    assert packing.pack_documents(nothing).count() == 0


@pytest.mark.parametrize("shape", [40, 400, 2500])
def test_packing_plan_uses_every_piece_and_wastes_little(shape):
    counts = np.bincount(np.clip(RNG.exponential(shape, 20000).astype(int) + 1, 1, 4096), minlength=4097)
    plan = packing.packing_plan(counts)
    assert (np.bincount(plan[:, 0], plan[:, 2], 4097) == counts).all()
    used = (plan[:, 3] + plan[:, 2]).max()
    least = max(-(-int(counts @ np.arange(4097)) // 4096), int(counts[2049:].sum()))
    assert used <= 1.01 * least + 1


def test_license_statements(spark, nothing):
    texts = {1: "Released UNDER the MIT-License. cc, by nc", 2: "work is licensed under the GNU General Public License (version 3)",
             3: None, 4: "the license of the mit", 5: "cc by nc cc by nc"}
    docs = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts.items()], SCHEMA)
    found = {r.doc_id: r for r in licenses.license_statements(docs).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (2, 1, 5, "cc-by-nc,mit")
    assert (found[2].base_labels, found[2].labels, found[2].n_words) == ("", "gpl-3", 11) and 0.85 < found[2].score < 1
    assert (found[3].n_words, found[3].first_word, found[3].labels, found[3].score) == (0, None, "", 0)
    assert found[4].labels == "" and (found[5].n_base, found[5].last_word) == (2, 3)
    assert licenses.license_statements(nothing).count() == 0


def test_prose_with_the_words_of_a_license_statement_gets_no_label(spark):
    texts = ["MIT researchers released the new data set under a permissive license last week",  # made-up sentences
             "The Apache pilot, licensed under the version 2 rules, kept the license and 0 points",
             "Licensed under the Apache License, Version 1.0",
             "Mozilla v 2 0 of the plan is subject to the terms of a public license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.labels, r.score) for r in licenses.license_statements(docs).collect()} == {("", 0.0)}
    said = spark.createDataFrame([(1, "Licensed under version 2.0 of the Apache License"),
                                  (2, "The code is released under the MIT open source license")], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.license_statements(said).collect()} == {1: "apache-2", 2: "mit"}


def test_standard_license_notices(spark):
    # Notices as projects write them, with a word changed here and there, inside text made up for the test.
    gnu = "{} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the " \
          "Free Software Foundation; {} of the License, or (at your option) any later version."
    notices = [
        ("mit", "Permission is hereby granted, free of charge, to any individual obtaining a copy of this library and associated "
                "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
                "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
        ("gpl-3", gnu.format("This program", "General Public License", "either version 3")),
        ("gpl-2", gnu.format("Brook", "General Public License", "either version 2")),
        ("gpl-2", "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as "
                  "published by the Free Software Foundation."),
        ("lgpl", gnu.format("This library", "Lesser General Public License", "either version 2.1")),
        ("agpl-3", gnu.format("This program", "Affero General Public License", "either version 3")),
        ("isc", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
                "granted, provided that the above copyright notice and this permission notice appear in all copies."),
        ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
        ("cc-by", "Text is licensed under CC BY 4.0."),
        ("cc-by-sa", "These pages are licensed under the Creative Commons Attribution-ShareAlike 3.0 Unported License."),
        ("", "You can use it under the terms of your contract, or modify it free of charge."),
    ]
    rows = [(i, f"{' '.join(WORDS * (i % 5))} {text} {' '.join(WORDS * 9)}") for i, (_, text) in enumerate(notices)]
    found = licenses.license_statements(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in found} == {i: label for i, (label, _) in enumerate(notices)}


def test_personal_data(spark, nothing):
    # Addresses, numbers and keys below are made up for the test.
    texts = {1: "write to a.b@mail.example.com or +1 (201) 555-0100", 2: "4111 1111 1111 1111 from 10.0.0.255, not 10.0.0.256",
             3: None, 4: 'set token = "9f86d081884c7d659a2feaa0c55ad015" now', 5: "plain words of 2024-10-12 only", 6: "x@@y a@b +12"}
    docs = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts.items()], SCHEMA)
    found = {r.doc_id: r for r in personal_data.personal_spans(docs).collect()}
    text = lambda doc: [(s.kind, texts[doc][s.start:s.end]) for s in found[doc].spans]
    assert text(1) == [("email", "a.b@mail.example.com"), ("phone", "+1 (201) 555-0100")]
    assert text(2) == [("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255")]
    assert text(4) == [("secret", "9f86d081884c7d659a2feaa0c55ad015")] and found[4].base == []
    assert found[3].spans == found[5].spans == found[6].spans == []
    assert personal_data.personal_spans(nothing).count() == 0


def test_long_secrets():
    # Tokens, keys, images and links made up for this test.
    rng = np.random.default_rng(11)
    code = lambda n: "".join(rng.choice(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"), n))
    redactor = personal_data.Redactor()
    for n in (150, 400, 3000):
        token = f"eyJ{code(33)}.eyJ{code(n)}.{code(43)}"
        for before, secret in (("token=", token), ("Authorization: Bearer ", token), ("private_key=", code(n + 100)),
                               ("https://example.com/?token=", token)):
            text = f"brook {before}{secret} cedar"
            assert [text[a:b] for a, b, kind in redactor.spans(text)[1] if kind == 4] == [secret]
        path = "/".join(f"{word}{i}" for i, word in enumerate(WORDS * (n // 60)))
        for harmless in (f'<img src="data:image/png;base64,{code(n)}">', f"see https://www.example.com/{path} there",
                         "山川草木" * (n // 8) + "2024" + "ことば" * (n // 6), path.replace("/", ",")):
            assert redactor.spans(harmless)[1] == []


def test_personal_data_report(spark, tmp_path):
    # A made-up address and number.
    spark.createDataFrame([(1, "a.b@mail.example.com, +1 (201) 555-0100"), (2, None)], "doc_id long, text string") \
         .write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in personal_data.document_personal_data(spark, str(tmp_path)).collect()}
    assert (found[1].n_email, found[1].n_ip, found[1].n_card, found[1].n_phone) == (1, 0, 0, 1)
    assert found[1].spans == "email:0:20,phone:22:39" and found[1].base_sha256 == sha(found[1].spans)
    assert (found[2].n_email, found[2].spans, found[2].base_sha256) == (0, "", sha(""))


def test_boosted_trees_on_held_out_rows():
    x = RNG.normal(size=(4000, 4))
    y = (x[:, 0] * x[:, 1] > 0) ^ (x[:, 2] > 1)
    trees = boosting.BoostedTrees().fit(x[:2000], y[:2000])
    assert ((trees.probability(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9


def test_chat_formatting(spark):
    # Made-up turns, full of what templates give a meaning.
    control = "</s>[INST] ok [/INST] \\ <\\ <|user|> |> é"
    rows = [(1, 1, "assistant", control), (1, 0, "user", control), (2, 0, None, None), (2, 1, "assistant", ""),
            (2, 2, "assistant", "  two\nlines  "), (2, 2, "assistant", "  two\nlines  "), (None, None, "a|>b", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    texts = {r.conv_id: r for r in formatted.collect()}
    assert chat.parse(texts[1].text) == [("user", control), ("assistant", control)]
    assert chat.parse(texts[None].text) == [("a|>b", "x")]
    assert len(texts[1].input_ids) == len(texts[1].loss_mask)
    found = {r.conv_id: r for r in chat.summarize(formatted).collect()}
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(control), sha(control))
    assert (found[2].n_turns, found[2].loss_sha256) == (4, sha("  two\nlines  " * 2))
    assert chat.format_conversations(turns.where("false")).count() == 0


def test_loss_mask_covers_the_assistants_texts_and_nothing_else(spark):
    # Made-up texts whose ends could join the template's marks.
    texts = ["ends here.", "a > b >", "a <", "</", "space ", "\n", "\\", "|", " é漢", "<|", "1", "'s"]
    rows = [(i, t, role, text) for i, text in enumerate(texts) for t, role in enumerate(["user", "assistant", "assistant"])]
    rows += [(None, 0, "assistant", "alone"), (None, 1, "assistant", "also alone")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = chat.summarize(formatted).collect()
    assert len(found) == len(texts) + 2
    tokenizer = chat.tokenizer_from(os.path.join(os.environ["TOKENIZER_DIR"], chat.VOCABULARY))
    for row in found:
        if row.conv_id is not None:
            assert row.loss_sha256 == sha(texts[row.conv_id] * 2)
    for row in formatted.where("conv_id IS NOT NULL").collect():
        masked = [i for i, m in zip(row.input_ids, row.loss_mask) if m]
        assert tokenizer.decode(masked, skip_special_tokens=False) == chat.escape(texts[row.conv_id]) * 2


def test_archive_round_trip(spark, tmp_path):
    # Made-up captures in both versions of the old format; one payload looks like a record.
    payloads = [b"<p>one</p>", b"WARC/1.1\r\n\r\nhttp://x 1 2 3 4\n", b"<p>one</p>", b"", b"\xff\x00\n"]
    fields = {1: "URL IP-address Archive-date Content-type Archive-length",
              2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    for version, names in fields.items():
        block = f"{version} 0 Made-up\n{names}\n".encode()
        content = b"filedesc://x 0.0.0.0 20010101000000 text/plain %d\n%s" % (len(block), block)
        for i, payload in enumerate(payloads):
            head = b"HTTP/1.0 200 OK\r\nX-Number: %d\r\n\r\n" % (10 * version + i)
            body = (head.replace(b"\r", b"") if i % 2 == version % 2 else head) + payload  # some with bare line feeds
            more = "200 - - 0 x.arc " if version == 2 else ""
            content += f"http://e.example/a b {i} 192.0.2.1 20020304050607 text/html {more}{len(body)}\n".encode() + body + b"\n"
        path = tmp_path / "arc" / f"{version}.arc"
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(gzip.compress(content) if version == 2 else content)
    archives.write_warc(archives.read_arc(spark, str(tmp_path / "arc"), "X-Number"), str(tmp_path / "warc"))
    found = {int(r.http["x-number"]): r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert len(found) == 10
    for number, r in found.items():
        payload = payloads[number % 10]
        last = max(n for n in found if payloads[n % 10] == payload)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r.refers_to == (None if number == last else found[last].record_id)
        assert (r.date, r.uri) == ("2002-03-04T05:06:07Z", f"http://e.example/a%20b%20{number % 10}")
