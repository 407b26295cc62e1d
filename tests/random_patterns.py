"""Generate random input texts and regexes covering a wide range of Java syntax. Many of the regexes are invalid."""

import random

PATTERN_TOKENS = (
    [
        "ab",
        "ba",
        "abc",
        "cab",
        "a",
        "b",
        "c",
        "A",
        "Ab",
        "é",
        "É",
        " ",
        "1",
        "😀",
        "-",
        ",",
        "&&",
        "#",
        "\n",
    ]
    * 3
    + ["(", ")", "|", "?", "*", "+"] * 5
    + [
        "(ab|ca)",
        "(?:bc|A)",
        "(a(b|c)|ca)",
        "(bc)",
        "[ab]",
        "[^a]",
        "[]a]",
        "[^]a]",
        "[a[bc]]",
        "[a-c&&[^b]]",
        "[|(]",
    ]
    + [
        ".",
        "^",
        "$",
        "[",
        "]",
        "}",
        "{0}",
        "{2}",
        "{0,2}",
        "{1,}",
        "{01}",
        "*?",
        "+?",
        "?+",
        "++",
    ]
    + [
        "(?i)",
        "(?iu)",
        "(?x)",
        "(?s)",
        "(?-i)",
        "(?:",
        "(?i:",
        "(?=",
        "(?!",
        "(?<=",
        "(?<!",
        "(?>",
        "(?<n>",
    ]
    + [
        r"\b",
        r"\d",
        r"\w",
        r"\s",
        r"\.",
        r"\(",
        r"\)",
        r"\|",
        r"\[",
        r"\]",
        "\\\\",
        "\\",
        r"\1",
        r"\k<n>",
    ]
    + [
        r"\x61",
        r"\x{62}",
        r"\u0063",
        r"\0141",
        r"\pL",
        r"\p{Lu}",
        r"\cJ",
        r"\N{LATIN SMALL LETTER A}",
    ]
    + [r"\Q", r"\E", r"\Qab\E", r"\Qa|b\E", "Q", "E"]
)
TEXT_TOKENS = [*"abc" * 6, "ab", "abc", *"ABéÉ 1😀.(|]}\\\n-"]


def random_pattern(rng: random.Random) -> str:
    return "".join(rng.choices(PATTERN_TOKENS, k=rng.randint(1, 7)))


def random_text(rng: random.Random) -> str:
    return "".join(rng.choices(TEXT_TOKENS, k=rng.randint(0, 12)))
