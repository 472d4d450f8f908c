"""Channel spellings that clash within a brand, worked by hand."""

from __future__ import annotations

from spendplan.operators.checks import channel_name_clashes


def test_case_and_white_space_variants_clash(spark):
    # Made-up channel spellings, including no-break and ideographic spaces.
    rows = [
        ("Acme", "Email"),
        ("Acme", " email "),
        ("Acme", "E-mail"),
        ("Acme", "Video"),
        ("Acme", "Vidéo"),
        ("Acme", "Paid Search"),
        ("Acme", "paid　　SEARCH"),
        ("Acme", "Social"),
        ("Beta", "email"),
        (None, "STRASSE"),
        (None, "straße"),
        (None, "Print"),
    ]
    channels = spark.createDataFrame(rows, "brand string, channel string")
    got = {(r.brand, r.channel, r.normalized) for r in channel_name_clashes(channels).collect()}
    assert got == {
        ("Acme", "Email", "email"),
        ("Acme", " email ", "email"),
        ("Acme", "Paid Search", "paid search"),
        ("Acme", "paid　　SEARCH", "paid search"),
        (None, "STRASSE", "strasse"),
        (None, "straße", "strasse"),
    }
