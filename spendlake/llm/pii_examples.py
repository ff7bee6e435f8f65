"""A starter table of labelled sentences for the personal-data tagger.

Every name, number and address in it is made up. Filler words are random letters, so the tagger learns from shapes
and cue words alone. Add rows labelled on your own corpus to teach it more.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spendlake.llm.spans import SPAN_LIST_TYPE, Span

# In the forms below, # is a digit, ~ a word, ^ a capitalised word, * a word in capitals, ` one capital
# and § any jumble of characters, which stands for all the shapes that the table lacks.
_VALUE_TEMPLATES = {
    "name": ("^ ^", "^ ^", "^ ^", "^ `. ^", "^ ^-^", "^ van ^"),
    "surname": ("^", "^", "^-^", "^ ^"),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+# (###) ###-####",
        "+## ## #### ####",
    ),
    "digits": (
        "###-####",
        "#### #######",
        "### ### ####",
        "## ## ## ## ##",
        "##########",
    ),
    "email": (
        "~@~.~",
        "~.~@~.~",
        "~.##@~#.~.~",
        "~ [at] ~ [dot] ~",
        "~.~ (at) ~ (dot) ~",
        "~[at]~.~",
    ),
    "street": (
        "# ^ Street",
        "## ^ Road",
        "### ^ Avenue",
        "#### ^ ^ Drive",
        "## ^ Lane",
        "### ^ St",
        "## rue ^",
    ),
    "card": (
        "#" * 16,
        "#" * 16,
        "#" * 15,
        "#### #### #### ####",
        "####-####-####-####",
    ),
    "ssn": ("###-##-####",),
    "number": ("`########", "#########", "``#######", "``######`"),
    "date": (
        "##/##/####",
        "####-##-##",
        "##.##.####",
        "# ^ ####",
        "## ^ ####",
        "^ ##, ####",
    ),
}
_VALUE_TYPES_BY_KIND = {
    "name": ("name", "surname"),
    "contact": ("phone", "phone", "digits", "email"),
    "address": ("street",),
    "account": ("card",),
    "identity": ("ssn", "number"),
    "birthdate": ("date",),
}
_CUES = {
    "name": (
        "my name is",
        "Name:",
        "Dear",
        "signed by",
        "written by",
        "Regards,",
        "me llamo",
        "ich heiße",
    ),
    "surname": (
        "Mr.",
        "Mrs.",
        "Ms.",
        "Dr.",
        "Prof.",
        "Mr",
        "Herr",
        "Frau",
        "Mme",
        "Sra.",
    ),
    "phone": ("", "", "call", "phone:", "reach me at"),
    "digits": ("phone:", "Tel.", "Tel:", "mobile:", "fax:", "call"),
    "email": ("", "", "email:", "write to"),
    "street": ("", "", "lives at", "Address:", "ship to"),
    "card": ("", "", "", "card", "Visa"),
    "ssn": ("", "SSN:", "social security number"),
    "number": ("passport", "passport number", "SSN", "licence number", "Passport:"),
    "date": ("born", "born on", "DOB:", "date of birth:", "geboren am"),
}
# Things that look personal and are not.
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "^ ^",
        "^ ^ ^",
        "^ ^ ^ ^ ^ ^",
        "the * ^ ^ ^,",
        "by ^ ^",
        "is ^ ^",
        "at ^",
        "to ^ ^",
        "on ^",
        "* *-* #.#.",
    ),
    *(
        "*",
        "* * *",
        "*!! *!! *!!",
        "~ | ^ | ~",
        "~&&& ^$$$",
        "^. ^. ^",
        "`. ^ ^",
        "^, ^",
        "^-^",
        "~: ^ ^",
    ),
    *(
        '~ = "~##~"',
        "~%%% ~.&&& St",
        "~ ~. St",
        "^ st",
        "^ ^ st",
        "~.~",
        "~.~ ~.~",
        "`, ~",
        "` ~",
        "^ `",
    ),
    *(
        "§",
        "§",
        "§ ^",
        "^ §",
        "§ §",
        "§ § §",
        "§ § § § §",
        "§ § § § § § § § §",
        "§ § § § § § § § § § § §",
    ),
    *(
        "#",
        "##",
        "###",
        "####",
        "## ~",
        "### ^",
        "# ^ ^",
        "## ## ##",
        "### ### ####",
        "#,###.##",
        "$##.##",
        "(####)",
    ),
    *(
        "on ##/##/####",
        "####-##-##",
        "##.##.####",
        "on ## ^ ####",
        "^ ##, ####",
        "####-####",
        "##:##",
        "###-####",
    ),
    *(
        "version #.#.#",
        "###.##.###.##",
        "order number #########",
        "#.###.###.#",
        "##.##.##.###",
    ),
    *(
        "ISBN ###-#-##-######-#",
        "``#######",
        "##########",
        "~=#~##~#",
        "*#*##*",
        "https://~.~/~",
        "(c) #### ^ ^",
    ),
)
_STOP_WORDS = (
    "the",
    "of",
    "and",
    "to",
    "is",
    "at",
    "on",
    "by",
    "in",
    "me",
    "my",
    "am",
    "was",
    "number",
)


def generate_training_examples(
    spark: SparkSession, rows: int = 6000, seed: int = 0
) -> DataFrame:
    """``rows`` sentences as ``text`` and ``spans``, the same for the same seed."""
    draws = random.Random(seed)
    texts, spans = zip(*(_generate_sentence(draws) for _ in range(rows)))
    return spark.createDataFrame(
        pa.table({"text": texts, "spans": pa.array(spans, SPAN_LIST_TYPE)})
    )


def _generate_sentence(draws: random.Random) -> tuple[str, list[Span]]:
    text, spans = _generate_filler(draws), []
    for _ in range(draws.randint(1, 3)):
        if draws.random() < 0.65:
            text += _generate_hard_negative(draws)
        else:
            kind, form = draws.choice(
                [
                    (kind, form)
                    for kind, forms in _VALUE_TYPES_BY_KIND.items()
                    for form in forms
                ]
            )
            cue = draws.choice(_CUES[form])
            text += f"{draws.choice([cue, cue[:1].upper() + cue[1:]])} ".lstrip()
            value = _fill_template(draws.choice(_VALUE_TEMPLATES[form]), draws)
            spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value
        ending = draws.choice(["", "", ",", "."])
        is_list = draws.random() < 0.25
        text += (
            " "
            if is_list
            else f"{ending} {_fill_template('^' if ending == '.' else '~', draws)} {_generate_filler(draws)}"
        )
    end = spans[-1].end if spans and draws.random() < 0.2 else len(text)
    return text[:end].rstrip(), spans


def _generate_hard_negative(draws: random.Random) -> str:
    """One of the decoys, or one word of a personal value on its own or over and over, as in spam."""
    word = draws.choice(
        draws.choice(draws.choice(list(_VALUE_TEMPLATES.values()))).split()
    )
    is_telling = "@" in word or "[at]~" in word or word.count("#") > 4
    if is_telling or draws.random() < 0.7:
        return _fill_template(draws.choice(_HARD_NEGATIVE_TEMPLATES), draws)
    word = _fill_template(
        draws.choice([word, word.lower(), "`"]), draws
    ) + draws.choice(["", "", ",", "."])
    return " ".join([word] * draws.choice([1, 5, 12]))


def _generate_filler(draws: random.Random) -> str:
    small = draws.choice(_STOP_WORDS)
    sentences = f"{draws.choice([small, small.capitalize()])}. {draws.choice(['^', '^. ^', '^. ^. ^', '^ ^'])}"
    forms = ("~", "~", "~", "~,", "~. ^", small, sentences)
    return "".join(
        f"{_fill_template(draws.choice(forms), draws)} "
        for _ in range(draws.randint(0, 3))
    )


def _fill_template(form: str, draws: random.Random) -> str:
    def drawn(slot: re.Match) -> str:
        if slot[0] == "§":
            return "".join(
                draws.choices(string.punctuation + "aaaAA99", k=draws.randint(3, 8))
            )
        if slot[0] in "#`":
            return draws.choice(
                string.digits if slot[0] == "#" else string.ascii_uppercase
            )
        word = "".join(draws.choices(string.ascii_lowercase, k=draws.randint(4, 8)))
        return {"~": word, "^": word.capitalize(), "*": word.upper()}[slot[0]]

    return re.sub(r"[#`~^*§]", drawn, form)
