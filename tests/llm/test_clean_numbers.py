"""Texts that only look like personal data. All of them are made up."""

from tallyhouse.llm.pseudonyms import pseudonymise


def test_tables_of_short_numbers_stay(spark):
    tables = [" ".join(str((7 * i * i + 3 * k) % 32 + 1) for i in range(40)) for k in range(60)]
    docs = spark.createDataFrame([(f"Monthly rain {t}",) for t in tables], "text string")
    assert pseudonymise(docs, "k").where("n_replaced > 0").count() == 0


def test_cards_in_groups_of_six_and_five_are_replaced(spark):
    row = pseudonymise(spark.createDataFrame([("3782 822463 10005",)], "text string"), "k").first()
    assert row["n_replaced"] == 1


def test_a_mail_address_of_very_many_labels_ends(spark):
    domain = ".label" * 50_000
    row = pseudonymise(spark.createDataFrame([(f"write to ann@mail{domain} now",)], "text string"), "k").first()
    assert row["n_replaced"] == 1 and row["text"].endswith(f"@mail{domain} now")
