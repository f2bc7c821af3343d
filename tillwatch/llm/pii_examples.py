"""Generate synthetic training data for the span model from an unlabelled corpus.

Each example is an excerpt of a real document with one synthetic value injected, using a PII
template, a non-PII template or no template. Numbers and title-case phrases already in the excerpts
are assumed not to be PII, so the model also learns from negatives that are typical of the corpus.
"""

from collections.abc import Callable
from itertools import cycle, islice
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit, regexp_instr, substring
from pyspark.sql.types import DataType

from tillwatch.bounded import create_local_df
from tillwatch.llm.columns import text_or_empty
from tillwatch.operators.sampling import exact_sample

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

_EXCERPT_CHARS = 300
_NUMBER_OR_TITLE = r"[0-9]|\p{Lu}\p{Ll}++ \p{Lu}"
_SYLLABLES = (
    "an bel cor da el fin gar hol is jo ka lin mar no or pe ri son ta ver".split()
)
_GIVEN_NAMES = "Ali Ana Anna Chen David Emma Hans James Jean John José Lena Maria Mary Paul".split()
_STREETS = "Street Avenue Ave Road Rd Lane Drive Boulevard Way Court".split()
_TITLE_SUFFIXES = (
    "Act Bank City Company Edition Group Island License Museum Park River Times".split()
)
# Pronouns and prepositions from the templates are added around both positive and negative
# examples, so the model does not learn them as signals of PII.
_FILLER_WORDS = (
    "about at for from he her him his in it me my of on she to us was we with".split()
)
_CONNECTORS = (
    " ",
    " ",
    ": ",
    " is ",
    " was ",
    " number ",
    " number is ",
    " no. ",
    ". ",
)

# Pipe-delimited templates. "~" is a placeholder for a connector, and "{}" for the value.
_PII_TEMPLATES = {
    "local_phone": (
        "phone~{}|tel~{}|my mobile~{}|her cell~{}|fax~{}|call {}|call me on {}|call us at {} today"
        "|reach him at {}|reach me on {}|text me at {}|ring {} after six|dial {}|contact her on {}"
        "|Telefon~{}|téléphone~{}|teléfono~{}"
    ),
    "ssn": "SSN~{}|my social security~{}|tax id~{}|his national insurance~{}|taxpayer~{}",
    "iban": "IBAN~{}|pay to {}|my bank account~{}|wire it to {} please|transfer to {}|Konto~{}",
    "account": (
        "account~{}|my card~{}|her credit card~{}|Visa~{}|his passport~{}|routing~{}|customer id~{}"
        "|driving licence~{}|charge it to {}|Konto~{}|compte~{}|cuenta~{}"
    ),
    "birth_date": (
        "born {}|she was born on {} in|date of birth~{}|my birthday~{}|DOB~{}|geboren am {}"
        "|né le {}|date de naissance~{}|fecha de nacimiento~{}"
    ),
    "ipv6": "IP~{}|my IPv6 address~{}|client~{}|user logged in from {}|visitor~{}",
    "spelled_email": "mail~{}|email me at {}|write to {}|contact {} about it|ask {}",
    "address": (
        "my address~{}|he lives at {} with|resides at {}|ship it to {}|deliver to {}|we moved to {}"
        "|her home~{}"
    ),
    "name": (
        "my name~{}|full name~{}|Mr {}|Mrs {}|Ms {}|Dr. {}|Dear {},|patient {}|signed {}"
        "|Regards, {}|contact {} for|ask {} about|{} said|said {}|{} told me|thanks to {}"
        "|written by {}|her son {}|my colleague {}|customer {} called"
        "|Herr {}|Frau {}|Madame {}|Señor {}"
    ),
}
# Values of these kinds are always PII when they are in their standard format.
UNAMBIGUOUS_KINDS = ("iban", "spelled_email", "address")
_NON_PII_NUMBER_TEMPLATES = (
    "order~{}|invoice~{}|version~{}|serial~{}|ISBN~{}|SKU~{}|part~{}|ticket~{}|build~{}|tracking~{}"
    "|the total~{}|released {}|last updated on {}|published {}|product code~{}|error~{}|model~{}"
    "|see pages {}|the score~{}|due on {}|{} km|{} kg|{} ms|{} bytes|{} USD|{} items|{} times"
)
_NON_PII_TITLE_TEMPLATES = (
    "the brand {}|the product name~{}|company name~{}|the film {}|chapter {}|the city of {}|the {}"
    "|under the {}|made by {}|shares of {} rose|{} was released|{} is a product|visit the {} site"
)


def _random_number(random: Random, *formats: str) -> str:
    """Fill a randomly chosen format: 0 is any digit, 1 is 1-5, x is a hex digit and z is zero."""
    charsets = {"0": "0123456789", "1": "12345", "x": "0123456789abcdef", "z": "0"}
    return "".join(
        random.choice(charsets.get(char, char)) for char in random.choice(formats)
    )


def _random_title(random: Random, num_words: int) -> str:
    words = (
        "".join(random.choices(_SYLLABLES, k=random.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words).title()


def _random_iban(random: Random) -> str:
    country = random.choice(("DE", "ES", "FR", "NO"))
    account = _random_number(random, "0" * 18, "0" * 20)
    check_digits = (
        98 - int(account + "".join(str(int(char, 36)) for char in country) + "00") % 97
    )
    iban = f"{country}{check_digits:02}{account}"
    return random.choice(("", " ")).join(
        iban[i : i + 4] for i in range(0, len(iban), 4)
    )


def _random_date(random: Random) -> str:
    year = random.randint(1930, 2029)
    month = random.randint(1, 12)
    day = random.randint(1, 28)
    formatted_dates = (
        f"{year}-{month:02}-{day:02}",
        f"{day}.{month}.{year}",
        f"{month:02}/{day:02}/{year}",
    )
    return random.choice(formatted_dates)


# Each entry is (kind, value generator, whether the value is PII even without context).
VALUE_GENERATORS: tuple[tuple[str, Callable[[Random], str], bool], ...] = (
    (
        "local_phone",
        lambda r: _random_number(r, "(100) 100-0000", "100-100-0000", "100.100.0000"),
        True,
    ),
    (
        "local_phone",
        lambda r: _random_number(r, "100-0000", "z10 0000000", "z100 000 000"),
        False,
    ),
    ("ssn", lambda r: _random_number(r, "100-10-1000"), True),
    ("ssn", lambda r: _random_number(r, "900-00-0000", "000 00 0000"), False),
    ("iban", _random_iban, True),
    (
        "iban",
        lambda r: _random_number(r, "AB00" + "0" * 16, "XK00 0000 0000 0000 00"),
        False,
    ),
    (
        "account",
        lambda r: _random_number(r, "0" * r.randint(8, 19), "0000 0000 0000 0000"),
        False,
    ),
    ("birth_date", _random_date, False),
    (
        "ipv6",
        lambda r: _random_number(r, "2xxx:xxx:xxxx::xxxx:xx", "2xxx" + ":xxxx" * 7),
        True,
    ),
    ("ipv6", lambda r: _random_number(r, "00:00:00:00", "x:x:x:x:x"), False),
    (
        "spelled_email",
        lambda r: f"{_random_title(r, 1)} (at) {_random_title(r, 1)} (dot) org".lower(),
        True,
    ),
    (
        "spelled_email",
        lambda r: f"{_random_title(r, 1)}[at]{_random_title(r, 1)}.com".lower(),
        True,
    ),
    (
        "address",
        lambda r: f"{r.randint(1, 999)} {_random_title(r, 1)} {r.choice(_STREETS)}",
        True,
    ),
    (
        "address",
        lambda r: f"{r.randint(1, 9999)} {_random_title(r, r.randint(2, 3))}",
        False,
    ),
    ("name", lambda r: f"{r.choice(_GIVEN_NAMES)} {_random_title(r, 1)}", True),
    ("name", lambda r: _random_title(r, 2), False),
    ("name", lambda r: _random_title(r, r.choice((2, 2, 3))), False),
)


def generate_synthetic_examples(
    documents: DataFrame, num_rows: int = 12_000, seed: int = 42
) -> DataFrame:
    """Generate ``num_rows`` texts annotated with their PII ``spans`` (kind, start, end).

    Samples at most ``num_rows`` documents and takes an excerpt around the first number or
    title-case phrase in each. If there are no documents, an empty excerpt is used.
    """
    text = text_or_empty("text")
    start = regexp_instr(text, lit(_NUMBER_OR_TITLE)) - _EXCERPT_CHARS // 4
    excerpt_expr = substring(text, greatest(start, lit(1)), _EXCERPT_CHARS)
    sampled_rows = (
        exact_sample(documents, "doc_id", num_rows, seed)
        .select(excerpt_expr)
        .limit(num_rows)
        .collect()
    )
    random = Random(seed)
    excerpts = sorted(excerpt for (excerpt,) in sampled_rows) or [""]
    examples = (
        _inject_synthetic_value(random, excerpt)
        for excerpt in islice(cycle(excerpts), num_rows)
    )
    return create_local_df(
        documents.sparkSession, examples, DataType.fromDDL(ANNOTATED_SCHEMA)
    )


def _inject_synthetic_value(random: Random, excerpt: str) -> tuple[str, list[tuple]]:
    kind, generate_value, is_standalone_pii = random.choice(VALUE_GENERATORS)
    value = generate_value(random)
    template_pool = [(_PII_TEMPLATES[kind], True)] * 4 + [("{}", is_standalone_pii)] * 2
    if kind == "name":
        template_pool += [
            (f"{{}} {random.choice(_TITLE_SUFFIXES)}", False),
            *[(_NON_PII_TITLE_TEMPLATES, False)] * 2,
        ]
    elif not (is_standalone_pii and kind in UNAMBIGUOUS_KINDS):
        template_pool += [
            ("q{}q|v_{}|{}_q|a3f{}e9", False),
            *[(_NON_PII_NUMBER_TEMPLATES, False)] * 3,
        ]
    templates, is_pii = random.choice(template_pool)
    template = random.choice(templates.split("|")).replace(
        "~", random.choice(_CONNECTORS)
    )
    prefix, suffix = random.choice(
        (template, template[0].upper() + template[1:])
    ).split("{}")
    insert_pos = max(excerpt.rfind(" ", 0, random.randint(0, _EXCERPT_CHARS)), 0)
    filler_before, filler_after = (
        random.choices(_FILLER_WORDS, k=random.randint(0, max_words))
        for max_words in (3, 1)
    )
    left_context = " ".join([excerpt[:insert_pos], *filler_before, prefix])
    spans = (
        [(kind, len(left_context), len(left_context) + len(value))] if is_pii else []
    )
    right_context = " ".join([*filler_after, excerpt[insert_pos:].lstrip()])
    # An uppercase letter or digit right after the value would be matched as part of it.
    return (
        left_context
        + value
        + suffix
        + (" " if right_context[:1].islower() else ". ")
        + right_context,
        spans,
    )
