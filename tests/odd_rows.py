"""Synthetic test rows covering each rule's edge cases. Many are intentionally malformed."""

import math

from tests.support import utc_datetime

SECONDS_PER_DAY = 86_400
NEW_YEAR_2022 = 1_640_995_200

EDGE_CASE_ROWS = {
    "movies": [
        ("", "No Id", "Noir"),
        ("m-pipes", "Only Pipes", "|||"),
        ("m-twice", "Twice", "Noir|Noir|| \tFarce |noir||"),
        ("m-blank", "", " "),
        ("m-null", None, None),
        ("m-split", "Zed", "Farce"),
        ("m-split", "Abe", "Noir"),
        ("m-split", None, None),
        ("m-wide", "\U0001f3ac", "\uff2e|\U0001f3ac"),
        ("m-wide", "\uffee", None),
    ],
    "users": [
        ("", "F", 18, "", ""),
        ("u-18", "M", 18, "1", None),
        ("u-19", "F", 19, "1", None),
        ("u-35", "M", 35, None, "00501"),
        ("u-36", "F", 36, "2", "00501"),
        ("u-50", "M", 50, "2", "00501"),
        ("u-51", "F", 51, "2", "00501"),
        ("u-unborn", "M", -1, "3", None),
        ("u-split", "M", 20, None, "1"),
        ("u-split", "F", 60, "4", "2"),
        ("u-null", None, None, None, None),
    ],
    "ratings": [
        *(
            (user, movie, rating, utc_datetime(NEW_YEAR_2022 + offset))
            for user, offset in (
                ("", -1),
                ("u-18", 0),
                ("u-19", 0),
                ("u-35", SECONDS_PER_DAY - 1),
                ("u-36", SECONDS_PER_DAY),
                ("u-50", 28 * SECONDS_PER_DAY),
                ("u-51", 29 * SECONDS_PER_DAY),
                ("u-unborn", 0),
                ("u-split", 0),
                ("u-null", 0),
                ("u-unlisted", 0),
            )
            for movie, rating in (
                ("", 4.5),
                ("m-pipes", 0.0),
                ("m-twice", 4.25),
                ("m-blank", -1.0),
                ("m-null", 10.0),
                ("m-split", 4.0),
                ("m-wide", 4.0),
                ("m-unlisted", 3.125),
            )
        ),
        *(
            ("u-18", "m-twice", invalid_rating, utc_datetime(0))
            for invalid_rating in (None, math.nan, math.inf, -math.inf)
        ),
        ("u-only-nan", "m-only-nan", math.nan, None),
        ("u-only-nan", "m-only-nan", math.nan, None),
        ("u-19", "m-split", 5.0, None),
        ("u-19", "m-twice", 1.0, utc_datetime(NEW_YEAR_2022)),
        ("u-early", "m-split", 2.0, utc_datetime(-0.5)),
        ("u-early", "m-split", 3.0, utc_datetime(1799.5)),
        ("u-early", "m-twice", 3.0, utc_datetime(3599.75)),
    ],
    "reviews": [
        (None, None, None, None, None),
        ("id", "review", "aspect", "category", "sentiment"),
        ("", "no id", "COST", "AREA", "negative"),
        ("r-empty", "", "COST", "EMPTY", "negative"),
        ("r-blank", " \t\x00 ", "COST", "BLANK", "negative"),
        ("r-stop", "It's ${x} 50%", "COST", "STOPPED", "negative"),
        ("r-tabs", "\t\ta\tb \t c\u00a0d\u2028e \x00f\t", "", "AREA", ""),
        ("r-tabs", 'A""B\r\nC\\D', None, "AREA", None),
        ("r;1\n%3B%", "semi colon", "A;B", "C\rD", "positive"),
        ("r-both", "la la la la la la la", "COST", "AREA", "positive"),
        ("r-both", "la la la la la la la", "COST", "AREA", "negative"),
        ("r-both", "la it's la, la", "COST", "AREA", "negative"),
        ("r-both", "\U0001f600 \uffee Ê ê e\u0302", "COST", "WIDE", "negative"),
        (" r-case", "one", "cost", "area", "Negative "),
    ],
    "stopwords": [
        ("it's",),
        ("${x}",),
        ("50%",),
        ("c\\d",),
        ("",),
        ("one\t",),
        ("la\nla",),
    ],
    "movie_lines": [
        ("odd.txt", line)
        for line in (
            "",
            " \t",
            ",,,",
            "m-short",
            "m-short,,,",
            "m-untitled, , Noir",
            "m-two, Two",
            "m-none, None, ,",
            ", Nameless, Noir",
            "m-pipes, Pipes, ||",
            "m-blank,, ",
            'm-comma, "Good, Bad", Noir',
            "m-twice, Twice, Noir|Noir|| \tFarce |",
            "m-null,",
            "m-split, Zed, Farce",
            "m-split, Abe, Noir",
            "\x00m-nul\x01,\x1fNul ,Noir\r",
        )
    ],
    "user_lines": [
        ("odd.txt", line)
        for line in (
            "",
            "u-short, M, 20",
            "u-short, M, 20,,,",
            "u-18, M, +18, 1",
            "u-19, F, 019, 1, ,x",
            "u-none, F, , ,1",
            "u-big, M, 2147483648, 1",
            "u-max, F, 2147483647, 1",
            "u-half, M, 31.5, 1, 1",
            "u-digits, F, \u0663, 1",
            "u-split, M, 20, 1, 1",
            "u-split, F, 60, 1, 1",
            "u-split, X, 1e1, 1, 1",
            ", F, -0, 1",
        )
    ],
    "rating_lines": [
        *(
            ("odd.txt", f"{user}, {movie}, {rating}, {seconds}")
            for user, rating, seconds in (
                ("u-18", "4.", "0"),
                ("u-19", ".5", "9999999999"),
                ("u-half", "+3e0", "-1"),
                ("u-max", "25E-1", "12345678901"),
                ("u-split", "003.7250", "\u0663"),
                ("", "-2", ""),
                ("u-none", "5", "1.0"),
            )
            for movie in (
                "",
                "m-untitled",
                "m-two",
                "m-pipes",
                "m-comma",
                "m-twice",
                "m-split",
            )
        ),
        *(
            ("odd.txt", f"u-18, m-two, {rating}")
            for rating in (
                "NaN",
                "Infinity",
                "1e999",
                "4d",
                "4f",
                "0x10",
                ".",
                "1e",
                "1_0",
                "4 5",
            )
        ),
        ("odd.txt", "u-18, m-two,,,,"),
        ("odd.txt", "u-18, m-two, ,1"),
        ("copy-1.txt", "u-18, m-two, 4, 7, extra"),
        ("copy-2.txt", "u-18, m-two, 4, 7, extra"),
    ],
    "review_files": [
        ("empty.csv", ""),
        ("headers.csv", "id;review\r\n\r\nid;review;aspect"),
        (
            "mixed.csv",
            'f1;"a\rb\r\nc\nd";COST;AREA;positive\r\nf2;b;;AREA;\r\nf3;c\rf4;d;;;\n',
        ),
        (
            "q.csv",
            '"f5";"a;""b"" \\";"";"AREA";"negative";"more"\n#f6; 5" nail ;COST\n;x\nf7;',
        ),
        (
            "old.csv",
            'r-both;"la LA new";COST;AREA;negative\nr-tabs;again;;AREA;\n"f;8";x;"A;B";C',
        ),
    ],
}
