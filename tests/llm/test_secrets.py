"""Secret scan: patterns, assignments and masking.  All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from martlake.llm import secrets

STRONG = "zQ8v-Lk2pW7xR4tN"  # made up


def kinds(text):
    return [(s.kind, text[s.start:s.end]) for s in secrets.find_spans(text)]


@pytest.mark.parametrize("text, literal", [
    (f'db_pass = "{STRONG}"', STRONG),
    (f"dbPassphrase: str = '{STRONG}'", STRONG),
    (f'{{"client_credentials": "{STRONG}"}}', STRONG),
    (f"DB_PWD={STRONG}\nmode=fast", STRONG),
    (f'part = "{STRONG}"\nother = 3\nauth_key = part', STRONG),
    (f'{{"private_key" => "{STRONG}"}}', STRONG),
    (f'config["db_pass"] = "{STRONG}"', STRONG),
    (f"os.environ['DB_PASS'] = '{STRONG}'", STRONG),
    (f'db_pass = """{STRONG}"""', STRONG),
    (f'db_pass = \'\'\'\n{STRONG}\'\'\'\nx = 1', f"\n{STRONG}"),
    (f'db_pass = f"{STRONG}"', STRONG),
    (f'db_pass = (\n    "{STRONG}"\n)', STRONG),
    (f'db_pass =\n    "{STRONG}";', STRONG),
    (f"db_pass: |\n  {STRONG}\nmode: fast", STRONG),
    (f"<db_pass>{STRONG}</db_pass>", STRONG),
    (f'<add key="db_pass" value="{STRONG}"/>', STRONG),
    (f"env:\n  - name: DB_PASS\n    value: {STRONG}\n", STRONG),
])
def test_literals_that_reach_sensitive_names(text, literal):
    assert ("named", literal) in kinds(text)


def test_constants_are_joined_and_carried():
    text = 'a = "zQ8v"\nb = a + "Lk2pW7xR4tN"\ndb_pass = b'  # made up
    assert kinds(text) == [("named", "zQ8v"), ("named", "Lk2pW7xR4tN")]


@pytest.mark.parametrize("literal", ["Tr7{kq9Zp2Lm", "Tr7<kq9Zp2Lm", "Tr7xxxkq9Zp2Lm", "q9Your7Zp2LmTr", "a<b>Tr7kq9Zp2Lm", "${DB:-Tr7kq9Zp2Lm}"])  # made up
def test_signs_of_a_placeholder_within_a_secret_do_not_hide_it(literal):
    assert kinds(f'db_pass = "{literal}"') == [("named", literal)]


def test_a_value_over_several_lines_is_found_whole():
    text = 'db_pass = (\n  "zQ8vLk"\n  "2pW7xR4tN"\n)\nk = "zQ8v"\n  + "Lk2pW7xR"\nauth_key = k'  # made up
    assert kinds(text) == [("named", p) for p in ("zQ8vLk", "2pW7xR4tN", "zQ8v", "Lk2pW7xR")]


def test_planted_secrets_and_look_alikes():
    """Made-up secrets in code and configuration, among settings that only look like them."""
    rng = random.Random(9)
    letters = "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789"
    forms = ['{n} = "{v}"', "{n}: '{v}'", 'conf["{n}"] = "{v}"', "<{n}>{v}</{n}>", "{n}: |\n  {v}", "export {n}={v}", '{n} = (\n  "{v}")',
             '"{n}": "{v}",', "{n} := `{v}`"]
    secret, plain = ["db_pass", "DB_PWD", "signing_credential", "privateKey", "auth_key"], ["sort_key", "title", "file_name", "cache_key", "region"]
    words = ["order", "line", "number", "profile", "customer", "eu", "west", "2"]
    found = wanted = right = 0
    for _ in range(400):
        planted, lines = set(), []
        for _ in range(6):
            if rng.random() < 0.5:
                planted.add(value := "".join(rng.choices(letters, k=16)))
                lines.append(rng.choice(forms).format(n=rng.choice(secret), v=value))
            else:
                lines.append(rng.choice(forms).format(n=rng.choice(plain), v="_".join(rng.sample(words, 3))))
        got = {literal for _, literal in kinds("\n".join(lines))}
        found, wanted, right = found + len(got), wanted + len(planted), right + len(got & planted)
    assert right >= 0.95 * wanted and right >= 0.95 * found


def test_all_parts_of_a_long_constant_are_found():
    parts = [f"{i:03}{STRONG[i % 9:i % 9 + 5]}" for i in range(300)]  # made up
    text = 'k = ""\n' + "".join(f'k = k + "{p}"\n' for p in parts) + "db_pass = k\n"
    assert kinds(text) == [("named", p) for p in parts]
    doubled = 'k = "ab"\n' + "k = k + k\n" * 3000 + "db_pass = k\n"
    assert kinds(doubled) == [("named", "ab")]


@pytest.mark.parametrize("text", [
    "He said: that is the key to it all.", 'title = "The whole story of it"', 'password_hint = "a pet 4 names long"',
    'db_pass = "${FROM_VAULT_1}"', 'db_pass = "your-pass-here-1"', 'db_pass = "<name of it>"', 'auth = f"Bearer {token}"',
    'sort_key = "customer_name_2"', 'primary_key = "order_line_number"', 'cache_key = "user:profile:settings"',
    "DB_PASS=\nMODE=fast9runner", "<title>Tr7kq9Zp2LmXw</title>", "notes: |\n  db works", 'x = """', "<key>", "name: key value: 3",
    'db_pass = "xxxxxxxxxx"', "key: value", "a == b", "", "x = ", "= x", "::",
])
def test_clean_text_has_no_findings(text):
    assert kinds(text) == []


def test_patterns_equal_a_plain_reading():
    rng = random.Random(3)
    words = ["token", "=", '"', "api_key", ":", " ", "AKIA", "ABCDEFGH12345678", "deadbeef", "0123456789abcdef", "é", "Password",
             "x", "ſecret", "\n", "abcdef", "Token"]
    plain = {"assign": r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
             "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    least = {"assign": 6, "access": 20, "hex": 24}
    for _ in range(3000):
        text = "".join(rng.choice(words) for _ in range(rng.randrange(30)))
        want = [(m.start(), i, kind, m.end()) for i, (kind, p) in enumerate(plain.items()) for m in re.finditer(p, text)
                if len(m[2] if kind == "assign" else m[0]) >= least[kind]]
        got = [(s.start, s.kind, s.end) for s in secrets.find_spans(text) if s.kind != "named"]
        assert got == [(a, k, b) for a, _, k, b in sorted(want)]


def test_masking_keeps_the_rest():
    text = f'token = "{"ab12" * 10}" and more'
    assert secrets.redact(text, secrets.find_spans(text), "*") == 'token = "*" and more'
    assert secrets.redact("plain", [], "*") == "plain"


def test_tables_with_nulls_repeats_and_clashing_columns(spark):
    secret = "token = " + "ab12" * 10
    rows = [(1, None, 0, None), (2, secret, 48, "k"), (2, secret, 48, "k"), (None, "é" * 50_000, 50_000, "k")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string")
    found = [(r.doc_id, len(r.spans)) for r in secrets.find_secrets(frame).collect()]
    assert sorted(found, key=str) == [(1, 0), (2, 2), (2, 2), (None, 0)]
    masked = secrets.redact_secrets(frame, length_column="n_chars")
    assert masked.columns == frame.columns
    assert sorted((r.text or "")[:20] for r in masked.collect()) == ["", "token = [secret]", "token = [secret]", "é" * 20]
    assert sorted(r.n_chars for r in masked.collect()) == [0, 16, 16, 50_000]
    assert secrets.find_secrets(frame.limit(0)).count() == 0
