"""Tests for secret detection and redaction. All credentials are fake."""

import ast
import re
from hashlib import sha256
from random import Random

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, write_corpus
from tillwatch.llm import queries
from tillwatch.llm.secret_scan import (
    BASE_KINDS,
    find_secrets,
    redact_secrets,
    scan_text,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def reference_base_spans(text):
    matches_by_kind = (
        [
            match
            for match in re.finditer(ASSIGNMENT_PATTERN, text)
            if len(match[2]) >= 8
        ],
        [match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 16],
        [match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 32],
    )
    spans = sorted(
        (m.start(), kind, m.end())
        for kind, matches in enumerate(matches_by_kind)
        for m in matches
    )
    serialized_spans = ",".join(
        f"{BASE_KINDS[kind]}:{start}:{end}" for start, kind, end in spans
    )
    return (*map(len, matches_by_kind), sha256(serialized_spans.encode()).hexdigest())


def test_base_findings_match_reference_patterns(spark, tmp_path):
    rng = Random(11)
    fragments = ["ToKen", "api_key", "apikey", "paſsword", "secret", ": ", *'==" 😀\n']
    fragments += ["AKIA", "ABC123", "0123456789abcdef", "0123456789abcdef", "x"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=60)) for _ in range(400)),
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    findings_df = queries.secret_findings(
        spark, write_corpus(spark, tmp_path, documents=rows)
    )
    expected = [reference_base_spans(text or "") for text in texts]
    assert (
        collect_by_id(findings_df, "n_assign", "n_access", "n_hex", "base_sha256")
        == expected
    )
    assert all(any(row[kind] for row in expected) for kind in range(3))


@pytest.mark.parametrize(
    ("text", "kind", "literals"),
    [
        ('dbPwd := "x9!kq#T7z"', "literal", ["x9!kq#T7z"]),
        ('{"user": "ann", "client_secret": "p@ss w0rd!"}', "literal", ["p@ss w0rd!"]),
        ("smtp:\n  pass: Tr0ub4dor&3  # rotate\n", "literal", ["Tr0ub4dor&3"]),
        ("export DB_PASS=c0rrect!horse && run", "literal", ["c0rrect!horse"]),
        ("<signingKey>q8Zr!v2Lm</signingKey>", "literal", ["q8Zr!v2Lm"]),
        ('#define WIFI_PASS "n3t!w0rk#77"', "literal", ["n3t!w0rk#77"]),
        ('password: str = "n3t!w0rk#77"', "literal", ["n3t!w0rk#77"]),
        ("conf['pwd'] = 'n3t!w0rk#77'", "literal", ["n3t!w0rk#77"]),
        (
            'a = "Zx81"\nb = "!qTr5m"\nc = a + b\npassword = c',
            "propagated",
            ["Zx81", "!qTr5m"],
        ),
        ('SEED=k2!Jd93mx\nAPI_TOKEN="${SEED}"', "propagated", ["k2!Jd93mx"]),
        (
            'v = "0ld!v4lue9"\nv = "n3w!v4lue7"\nconnect(pwd=v)',
            "propagated",
            ["n3w!v4lue7"],
        ),
        ("db_pass: correcthorsebattery", "literal", ["correcthorsebattery"]),
        (
            "[db]\nuser = ann\npwd = correcthorsebattery\n",
            "literal",
            ["correcthorsebattery"],
        ),
        ("export PG_PASS=mysecretpassword", "literal", ["mysecretpassword"]),
        (
            'passphrase = "plum horse battery staple"',
            "literal",
            ["plum horse battery staple"],
        ),
        ('pwd: "Plum Horse Battery"', "literal", ["Plum Horse Battery"]),
        (
            'url = "postgres://ann:k2!J@93mx@db.example:5432/a"',
            "literal",
            ["k2!J@93mx"],
        ),
        ("Try redis://:k2!Jd93mx@cache.example next.", "literal", ["k2!Jd93mx"]),
        ("git clone https://token:k2!Jd93mx@git.example/a", "literal", ["k2!Jd93mx"]),
        (
            'P=k2!Jd93mx\nDB_URL="mysql://ann:${P}@db"\nP=l4ter!v4lue',
            "propagated",
            ["k2!Jd93mx"],
        ),
        (
            "a:\n  pwd: |-\n    q8Zr!\n\n    v2Lm\n  user: ann",
            "literal",
            ["q8Zr!\n\n    v2Lm"],
        ),
        ("- pwd: >\r\n    q8Zr!v2Lm\r\n  user: ann", "literal", ["q8Zr!v2Lm"]),
        ("run: |\n  cd /srv\n  DB_PASS=k2!Jd93mx\n", "literal", ["k2!Jd93mx"]),
        (
            "shared: &first k2!Jd93mx\ndb:\n  pass: *first\n",
            "propagated",
            ["k2!Jd93mx"],
        ),
    ],
)
def test_detects_literals_assigned_or_propagated_to_sensitive_names(
    text, kind, literals
):
    actual = [
        (finding.kind, text[finding.start : finding.end]) for finding in scan_text(text)
    ]
    assert actual == [(kind, literal) for literal in literals]


@pytest.mark.parametrize(
    "text",
    [
        'title = "x9!kq#T7z"',
        'password_prompt = "Passw0rd: >"',
        'pwd = "${FROM_ENV}"; pass = "<put it here>"; pw = "********"; secret = ""',
        'pwd = read_input("x9!kq#T7z")',
        "pwd = settings.database.login",
        'if pwd == "x9!kq#T7z": pass',
        'pwd = "Please type it again."',
        "The secret: nobody knew. See https://example.org/a?b",
        'public_key = "x9!kq#T7zA1b2C3"',
        "self.pwd = userpassword\npwd: SecretString\nShe gave him a pass: congratulations",
        'pwd = "must not be blank"; pw = "Clave actual incorrecta"; pass = "Forgot Your Password"',
        "postgres://user:password@host/db and amqp://user:{password}@host",
        "https://example.org:8080?mail=ann.lee@example.org",
        "pwd: |\nuser: k2!Jd93mx",
        "pwd: >\n  Choose a long one.\n  Never share it.\n",
    ],
)
def test_ignores_code_and_prose_without_secrets(text):
    assert scan_text(text) == []


def reference_secrets(program, sensitive_names):
    """Return the literals that propagate to a sensitive name, using Python's AST parser."""
    literals_by_name, secrets = {}, set()
    for statement in ast.parse(program).body:
        nodes, name = list(ast.walk(statement.value)), statement.targets[0].id
        literals = {node.value for node in nodes if isinstance(node, ast.Constant)}
        literals_by_name[name] = literals.union(
            *(literals_by_name[node.id] for node in nodes if isinstance(node, ast.Name))
        )
        secrets |= literals_by_name[name] if name in sensitive_names else set()
    return secrets


def test_constant_propagation_matches_ast_reference():
    rng = Random(12)
    sensitive_names = ["db_pwd", "signingKey", "PASSPHRASE"]
    seen_kinds = set()
    for _ in range(300):
        lines, defined_names = [], []
        for _ in range(12):
            values = [
                "!" + "".join(rng.sample("ghjkmnQRSTUVW23456789#", 11))
                for _ in range(3)
            ]
            literals = [
                rng.choice(['"%s"', "'%s'", 'r"%s"', '"""%s"""']) % v for v in values
            ]
            name = rng.choice([*sensitive_names, *"abcdef", "title", "pwd_file"])
            operands = rng.sample(literals + defined_names, rng.randint(1, 3))
            lines.append(name + rng.choice(["=", " = "]) + " + ".join(operands))
            defined_names.append(name)
        program = rng.choice(["\n", "; "]).join(lines)
        findings = scan_text(program)
        assert {
            program[span.start : span.end] for span in findings
        } == reference_secrets(program, sensitive_names)
        seen_kinds |= {finding.kind for finding in findings}
    assert seen_kinds == {"literal", "propagated"}


def test_scans_long_adversarial_inputs_in_linear_time():
    assignment_chain = 'v0 = "k2!Jd93mx"\n' + "".join(
        f"v{n + 1} = v{n} + v{n}\n" for n in range(20_000)
    )
    assert [
        finding.kind for finding in scan_text(f"{assignment_chain}pwd = v20000")
    ] == ["propagated"]
    for fragment in ("z", "a.", 'a="', "<a>", "a=", " ", "a = `", 'a = """'):
        assert scan_text(fragment * 100_000 + ":") == []
    for fragment in ("://a:", "://a:b@c ", " pwd: |\n", "a=bcdefghijkl # ", "a: &b "):
        assert scan_text(fragment * 50_000) == []


def test_redaction_preserves_variable_names_nulls_and_other_columns(spark):
    hex_key = "0123456789abcdef" * 2
    filler = "é " * 300_000
    cases = {text: text for text in EDGE_CASE_TEXTS} | {
        f"\ufeff😀 token = \"{hex_key}\"\ufeff pwd = 'n3t!w0rk#77'": (
            "\ufeff😀 token = \"[SECRET]\"\ufeff pwd = '[SECRET]'"
        ),
        f"{hex_key}\ufeff{filler}{hex_key}": f"[SECRET]\ufeff{filler}[SECRET]",
        f"{hex_key} " * 5000: "[SECRET] " * 5000,
    }
    redacted_df = redact_secrets(documents(spark, cases, "secrets"))
    assert collect_by_id(redacted_df, "text", "secrets") == [
        (text, "kept") for text in cases.values()
    ]
    assert collect_by_id(find_secrets(redacted_df), "secrets") == [[]] * len(cases)
    assert redact_secrets(documents(spark, [])).collect() == []
