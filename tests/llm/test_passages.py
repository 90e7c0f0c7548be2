"""Benchmark leaks and repeated lines on small made-up texts."""

import random

from tillroll.llm import decontamination


def test_leaks(spark):
    question = (
        "In the morning Tom has 12 apples and gives 5 of them to Mary, then Tom walks 3 km to the old market "
        "and buys 12 more."
    )
    changed = question.replace("Tom", "Ann").replace("12", "40").replace("Mary", "Bob").replace("km", "miles")
    confused = question.replace("Tom walks", "Zoe walks").replace("buys 12", "buys 99")
    other = "Short question of nine words about nothing at all."
    filler = "Some quite ordinary words stand before and after it all the time. " * 3
    rng = random.Random(3)
    noise = " ".join(rng.choices(question.split(), k=3000))
    texts = [
        None, "", filler, filler + question + filler, filler + changed + filler, filler + confused, noise,
        "x " + question.upper().lower() * 2, filler + other, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15", filler * 2000 + other,
        " ".join(question.split()[4:20]), " ".join(question.split()[4:13]),
    ]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, texts[3], ""), (None, question, "")]
    items = [(1, question), (2, other), (3, None), (4, "too short"), (5, "1 2 3 4 5 6 7 8 9 10"), (1, question), (None, other)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.same_values for r in decontamination.leaks(documents, benchmark).collect()}
    assert got == {(3, 1): True, (4, 1): False, (8, 2): True, (10, 2): True, (11, 1): True, (7, 1): True}
    assert decontamination.leaks(documents.limit(0), benchmark).count() == 0
    assert decontamination.leaks(documents, benchmark.limit(0)).count() == 0


def test_copies_in_other_case_are_leaks(spark):
    question = "On Monday, Mary, Tom and Ann walk to the market, buy 12 apples, and give Bob half of them. How many are left?"
    documents = spark.createDataFrame([(1, question.upper()), (2, question.lower())], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    got = decontamination.leaks(documents, benchmark).collect()
    assert {(r.doc_id, r.same_values) for r in got} == {(1, True), (2, True)}


def test_copies_of_questions_full_of_numbers_are_leaks(spark):
    question = "What is the mean of 12, 15, 18, 21, 24, 27 and 30?"
    documents = spark.createDataFrame([(1, f"Solve this. {question} Then rest.")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    got = decontamination.leaks(documents, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.same_values) for r in got] == [(1, 1, True)]


def slow_distance(x, y):
    row = list(range(len(y) + 1))
    for i, a in enumerate(x):
        new = [i + 1]
        for j, b in enumerate(y):
            new.append(min(row[j + 1] + 1, new[j] + 1, row[j] + (a != b)))
        row = new
    return row[-1]
