"""Card numbers beside other numbers. All numbers are made up or public test numbers."""

from tallyhouse.llm.pseudonyms import pseudonymise

CARD, SPACED = "4111111111111111", "4111 1111 1111 1111"


def test_cards_beside_other_numbers_are_replaced(spark):
    frames = ["{}", "card {} 12/27", "{} 123", "no 12 {}", "exp 12 27 {} 123.", "1234 {}", "{} 7 8 9 and"]
    rows = [(f, f.format(c)) for f in frames for c in (CARD, SPACED)]
    kept = ["4000 0000 0000 0001 12", "1 2 3", "4000000000000001 123"]
    many = " ".join(["0 1"] * 500)
    docs = spark.createDataFrame([*rows, *[("", k) for k in kept], ("many", many)], "frame string, text string")
    got = pseudonymise(docs, "k").collect()
    plain = {CARD: got[0]["text"], SPACED: got[1]["text"]}
    assert plain[CARD] != CARD and plain[SPACED].replace(" ", "") == plain[CARD]
    for (frame, text), row in zip(rows, got, strict=False):
        assert SPACED not in row["text"] and CARD not in row["text"], text
        assert row["n_replaced"] == 1
    assert [r["text"] for r in got if r["frame"] == ""] == kept


def test_other_values_after_a_card_are_replaced_too(spark):
    others = ["555-123-4567", "2024-01-05", "10.20.30.40", "12@mail.example.com", "4012 8888 8888 1881"]
    docs = spark.createDataFrame([(f"{SPACED} {o}",) for o in others], "text string")
    for other, row in zip(others, pseudonymise(docs, "k").collect(), strict=True):
        assert row["n_replaced"] == 2 and SPACED not in row["text"] and other not in row["text"]
