"""Benchmark items whose first sentence is very short. All texts are made up for the tests."""

from tallyhouse.llm.decontaminate import benchmark_leaks


def test_items_with_a_short_first_sentence_are_found(spark):
    items = [
        (1, "Green kettles. They whistle louder than copper ones when the valley wind turns north."),
        (2, "Marzipan. Bakers fold it twice before the almond crust begins to darken."),
        (3, "How many moons circle the fourth planet. Two small moons."),
    ]
    filler = " ".join(f"w{i}" for i in range(300))
    rows = [(i, f"{filler} {text} {filler}") for i, text in items]
    rows += [(4, filler), (5, items[0][1].replace("Green kettles", "Kettles, green")), (6, "Green kettles. Marzipan.")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, benchmark).collect()} == {(1, 1), (2, 2), (3, 3)}
