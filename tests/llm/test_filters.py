"""Quality, toxicity, licence and personal data operators on made-up texts."""

import random

from pyspark.sql import functions as F

from veldcast.llm import licences, personaldata, quality, toxicity
from veldcast.llm.licence_texts import LICENCE_PARAGRAPHS


def sentence(rng, n=80):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_quality_drops_what_is_out_of_line(corpus_of):
    rng = random.Random(2)
    texts = [sentence(rng) for _ in range(60)] + [sentence(rng).replace(" ", "$$$ "), "too short", None, "again and " * 60]
    rows = {r.doc_id: r for r in quality.judge(corpus_of(texts)).collect()}
    assert all(rows[i].kept for i in range(60))
    assert not any(rows[i].kept for i in range(60, 64))
    assert [rows[i].base_failed for i in range(60, 64)] == [False, True, True, True]
    assert rows[63].n_repeat_words == 120 and rows[60].n_symbols == 3 * 79


def test_each_quality_metric_has_a_limit_of_its_own(corpus_of):
    rng = random.Random(3)
    lines = [sentence(rng, 8) for _ in range(12)]
    outliers = [
        sentence(rng).replace(" ", "xyz "),  # long words
        sentence(rng).replace(" ", " # "),  # symbols
        "\n".join(f"{line}\nab" for line in lines),  # 11 of 24 lines are copies
        f"{sentence(rng, 55)} {' '.join(['one two three'] * 15)}",  # 45 of 100 words are repeated
    ]
    rows = {r.doc_id: r for r in quality.judge(corpus_of([sentence(rng) for _ in range(60)] + outliers)).collect()}
    assert all(rows[i].kept for i in range(60))
    assert not any(rows[i].base_failed or rows[i].kept for i in range(60, 64))
    assert rows[63].n_repeat_words == 45


def test_toxicity_on_held_out_texts(spark, corpus_of):
    rng = random.Random(4)
    # made-up insults stand in for a lexicon
    texts = [sentence(rng, 30) + (f" {rng.choice(['grobnik', 'snurfel'])} " if i % 5 == 0 else "") for i in range(600)] + [None, ""]
    docs = corpus_of(texts)
    labels = docs.filter("doc_id < 600").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    rows = toxicity.score_with_holdout(docs, labels).collect()
    assert len(rows) == 602 and all(0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == (r.doc_id < 600 and r.doc_id % 5 == 0) for r in rows if r.held_out)
    assert toxicity.score_with_holdout(docs, labels.limit(0)).filter("predicted = 1").count() == 0


def test_licence_notices(corpus_of):
    texts = ["intro\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.", None, "She lost her license in the rain.", ""]
    found = licences.find_licences(corpus_of(texts)).filter("confirmed").collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(0, 1, "MIT"), (1, 0, "Apache-2.0")]


def test_related_licences_are_told_apart(corpus_of):
    known = [(family, text) for family, texts in LICENCE_PARAGRAPHS.items() for text in texts]
    unnamed = "This program is free software: you can redistribute it and/or modify it under the terms"
    found = licences.find_licences(corpus_of([text for _, text in known] + [unnamed])).filter("confirmed").collect()
    assert {r.doc_id: r.family for r in found} == {i: family for i, (family, _) in enumerate(known)}


def test_personal_data_and_companions(corpus_of):
    # all names, numbers and addresses are made up for the test
    texts = [None, "mail a.b@c.de, 1.2.3.4", "card 4111 1111 1111 1111 or 4111 1111 1111 1112", "+49 (30) 123-4567 é 300.1.1.1", "9" * 5000]
    texts += [f"{a} Grenwold {b} zed@quux.org {c}" for a, b, c in (("hello", "writes", "today"), ("then", "said", "so"), ("dear", "of", "ok"))]
    texts += [f"some{i} words user{i}@mail.org" for i in range(40)]
    docs = corpus_of(texts)
    spans = {r.doc_id: r.spans for r in personaldata.spans(docs).collect()}
    assert [spans[i] for i in range(5)] == ["", "email:5:13,ip:15:22", "card:5:24", "phone:0:17", ""]
    assert spans[5] == "term:6:14,email:22:34"
    masked = {r.doc_id: r for r in personaldata.sanitise(docs).collect()}
    assert masked[0].text is None and masked[1].text == "mail <email>, <ip>" and masked[5].text == "hello  writes <email> today"
    assert masked[5].votes == "extra"


def test_copies_do_not_hide_a_companion(corpus_of):
    # the name and all addresses are made up for the test
    texts = [f"{a} Grenwold {b} zed@quux.org {c}" for a, b, c in (("hello", "writes", "today"), ("then", "said", "so"), ("dear", "of", "ok"))]
    texts += [f"some{i} words user{i}@mail.org" for i in range(40)]
    texts += ["regards Grenwold from zed@quux.org now"] * 60 + ["a page about Grenwold alone"] * 60
    spans = {r.doc_id: r.spans for r in personaldata.spans(corpus_of(texts)).collect()}
    assert spans[0] == "term:6:14,email:22:34" and spans[43] == "term:8:16,email:22:34" and spans[103] == "term:13:21"


def test_short_names_are_companions(corpus_of):
    # the names and all addresses are made up for the test
    around = [("hello", "writes", "today"), ("then", "said", "so"), ("dear", "of", "ok"), ("ask", "or", "call")]
    texts = [f"{a} {name} {b} {address} {c}" for name, address in (("Kim", "zed@quux.org"), ("李", "+49 30 1234567")) for a, b, c in around]
    texts += [f"so{i} of user{i}@mail.org is it{i}" for i in range(40)]
    spans = {r.doc_id: r.spans for r in personaldata.spans(corpus_of(texts)).collect()}
    assert spans[0] == "term:6:9,email:17:29" and spans[4] == "term:6:7,phone:15:29" and spans[8] == "email:7:21"
