"""Operators that judge, scan or encode documents one by one, against plain restatements and the libraries."""

import base64
import hashlib
import os
import random
import re
import time
from collections import Counter

import pytest
import sentencepiece
import tiktoken

from strata.llm import licenses, token_counts
from strata.llm.byte_bpe import Codec, decode, encode, round_trip_digests
from strata.llm.licenses import find_licenses, known_digests
from strata.llm.license_texts import BSD_3, BSD_WARRANTY, MIT
from strata.llm.quality_rules import LineRules, apply_line_rules, judge
from strata.llm.secrets import find_secrets, scan
from strata.llm.token_counts import Transducer, count_tokens

PROSE = "\n".join(f"Fox {n} saw {n + 20} hens, then {n * 7} geese, near barn {n * n}." for n in range(10))
#: Made-up texts with everything that may trip an operator.
TEXTS = [
    None,
    "",
    "   \n\t ",
    "one",
    PROSE,
    PROSE + "\nAll rights reserved.",
    "Home | About | News | Contact | Help\n" * 12,
    "BUY!! NOW!! CHEAP!! " * 30,
    "same words again and " * 40,
    "dup line here\ndup line here\r\ndup line here\n\n\n",
    "naïve 漢字 😀\x1c tail\x85end   it's <|endoftext|> ▁x",
    "very long " + "word another thing. " * 20_000,
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """All texts, one row twice, and columns whose names are also names of results."""
    rows = [(n, text, "own") for n, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None)], "doc_id long, text string, KEPT string")


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_line_rules_figures_match_their_definitions(odd_docs):
    rows = apply_line_rules(odd_docs).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[at : at + 3]) for at in range(len(words) - 2)]
        repeated = {w for w, n in Counter(windows).items() if n > 1}
        covered = {at + k for at, w in enumerate(windows) if w in repeated for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == sum(line in lines[:at] for at, line in enumerate(lines)) if len(lines) < 99 else True
        assert row.n_repeat_words == len(covered)
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_line_rules_keep_prose_and_drop_page_furniture(odd_docs):
    rows = {row.doc_id: row for row in apply_line_rules(odd_docs).collect()}
    assert rows[4].kept and rows[4].clean_text == PROSE
    assert rows[5].kept and rows[5].clean_text == PROSE and rows[5].n_boilerplate_lines == 1
    assert rows[6].n_navigation_lines == 12 and rows[6].lost_share == 1.0
    assert rows[7].n_punctuation_lines == 1
    assert not any(rows[n].kept for n in (0, 1, 2, 3, 6, 7, 8))


def test_results_replace_columns_of_the_same_name(odd_docs):
    result = apply_line_rules(odd_docs)
    assert [name.lower() for name in result.columns].count("kept") == 1
    assert dict(result.dtypes)["kept"] == "boolean"


@pytest.mark.parametrize("operator", [apply_line_rules, find_secrets])
def test_empty_table_gives_empty_result(odd_docs, operator):
    assert operator(odd_docs.limit(0)).count() == 0


def test_secret_formats():
    key = "AKIA" + "Q7" * 8  # invented credentials, as all in this module
    text = f'é token = "abcd1234efgh"; {key} API_KEY:short secret=abc password: zyxw9876; {"0a" * 16}'
    spans = [(s["kind"], text[s["start"] : s["end"]]) for s in scan(text.encode())["secret_spans"]]
    assert spans == [
        ("assign", 'token = "abcd1234efgh'),
        ("access", key),
        ("assign", "password: zyxw9876"),
        ("hex", "0a" * 16),
    ]


def test_a_short_value_uses_up_its_match():
    assert scan(b"token = secret:abcdefghij")["n_assign"] == 0


@pytest.mark.parametrize(
    "source, secret",
    [
        ('k = "q8$r7TnW2pLx9"\npassword = k', "q8$r7TnW2pLx9"),
        ('a = b; b = "Zk3$x9Qp2Lw8"; pwd = a', "Zk3$x9Qp2Lw8"),
        ("auth_token => 'zX8!kk29Lmm'", "zX8!kk29Lmm"),
        ('title = "Zk3$x9Qp2Lw8"', None),
        ('password = "<your password>"', None),
        ('say: "hello there my friend"', None),
    ],
)
def test_literals_are_secret_when_they_reach_a_sensitive_name(source, secret):
    found = scan(source.encode())
    assert [source[s["start"] : s["end"]] for s in found["secret_spans"]] == ([secret] if secret else [])
    assert secret is None or secret not in found["redacted_text"]


@pytest.mark.parametrize(
    "source, secret",
    [  # all values are made up for this test
        ("# keys\nAWS_SECRET_ACCESS_KEY=wQalrYUtnGEMI/K7NDEMG/bPyRfi\nPORT=80", "wQalrYUtnGEMI/K7NDEMG/bPyRfi"),
        ("export DB_PWD=8fKx2;Lw9&q=Zt # local", "8fKx2;Lw9&q=Zt"),
        ("[db]\nhost = h1\ndb.pwd = correcthorse\n", "correcthorse"),
        ("db:\n  db_pwd: Xk29fhQ7Lm2p\n  port: 80", "Xk29fhQ7Lm2p"),
        ("keys:\n  - private_key: 9Zx8Kq27Lw\r\n", "9Zx8Kq27Lw"),
        ("{user: bob, pwd: Xk29fhQ7Lm2p, port: 80}", "Xk29fhQ7Lm2p"),
        ("url=jdbc:db://h/x?user=bob&pwd=Xk29fhQ7Lm2p&tls=1", "Xk29fhQ7Lm2p"),
        ("first=Xk29fhQ7Lm2p\nDB_PWD=$first", "Xk29fhQ7Lm2p"),
        ("self.private_key = private_key", None),
        ("pwd = os.getcwd()\nPWD=/home/bob/source", None),
        ("auth_url: https://login.example.com/oauth2/start", None),
        ("author: Christopher\ntokenizer: words-and-marks", None),
    ],
)
def test_unquoted_values_of_configuration_files(source, secret):
    found = scan(source.encode())
    assert [source[s["start"] : s["end"]] for s in found["secret_spans"]] == ([secret] if secret else [])
    assert secret is None or secret not in found["redacted_text"]


@pytest.mark.parametrize(
    "value",  # all made up for this test
    ["$uper9xK!q2Lw", "Test9x!Kq27Lw", "%k2!Lw9xQz", "{Zt7!pQ2x", "<9xK!q2Lw", "my$9xK!q2Lw", "Change!9xKq2", "$uper9xKq2Lw", "xX9!the2Lw"],
)
def test_literals_that_only_begin_like_a_placeholder_are_secret(value):
    assert scan(f'password = "{value}"'.encode())["redacted_text"] == 'password = "[SECRET]"'


@pytest.mark.parametrize(
    "value", ["${DB_PWD}", "$DB_PWD", "<password here>", "{{ vault.pwd }}", "%(db_pwd)s", "%DB_PWD%", "your-password", "changeme", "your_api_key_here", "xxxxxxxx"]
)
def test_placeholders_are_no_secrets(value):
    assert scan(f'pwd = "{value}"'.encode())["secret_spans"] == []


@pytest.mark.parametrize(
    "source, secret",
    [  # all values are made up for this test
        ('pwd = """Xk29fhQ7\nLm2p"""', "Xk29fhQ7\nLm2p"),
        ('pwd = "Xk29fh" + "Q7Lm2p"', 'Xk29fh" + "Q7Lm2p'),
        ('user, pwd = "bob", "yK29fhQ7Lm2p"', "yK29fhQ7Lm2p"),
        ("run env=DB_PWD=Xk29fhQ7Lm2p9 now", "Xk29fhQ7Lm2p9"),
        ("run --db-pwd=Xk29fhQ7Lm2p9 now", "Xk29fhQ7Lm2p9"),
        ("DB_PWD=" + "z" * 210 + "Kq27Lw9xPr1!Tn" * 8, "z" * 210 + "Kq27Lw9xPr1!Tn" * 8),
    ],
)
def test_literals_in_parts_lists_chains_and_with_a_late_random_part(source, secret):
    assert [source[s["start"] : s["end"]] for s in scan(source.encode())["secret_spans"]] == [secret]


@pytest.mark.parametrize(
    "text",
    ["x=" + "a" * 500_000, "=" * 500_000 + "a", "token=" * 80_000, "a-" * 250_000, 'a="' * 150_000, "a:" * 250_000, "a, " * 150_000 + "=",
     "".join(f"a{n} = a{n + 1}\n" for n in range(30_000)) + "pwd = a0"],
    ids=["letters", "marks", "chained names", "dashes", "open quotes", "colons", "commas", "linked names"],
)
def test_long_texts_without_breaks_take_linear_time(text):
    started = time.process_time()
    scan(text.encode())
    judge(text.encode(), LineRules())
    assert time.process_time() - started < 20


def test_a_value_is_redacted_beyond_the_part_that_a_format_matches():
    assert scan(b"password=Abcdefgh12!Kq27Lw x")["redacted_text"] == "password=[SECRET] x"  # made up


def test_secret_scan_of_odd_rows(odd_docs):
    rows = find_secrets(odd_docs).collect()
    assert len(rows) == len(TEXTS) + 2
    assert all(row.redacted_text == (row.text or "") and row.secret_spans == [] for row in rows)
    assert rows[0].format_sha256 == hashlib.sha256(b"").hexdigest()


def random_texts(alphabet, count, longest):
    draw = random.Random(5)
    return ["".join(draw.choices(alphabet, k=draw.randrange(longest))) for _ in range(count)]


@pytest.mark.parametrize("chunk", [1, 2, 7, 1 << 16])
def test_transducer_counts_like_its_library(tokenizers, monkeypatch, chunk):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), Transducer(path)
    monkeypatch.setattr(token_counts, "CHUNK_CHARACTERS", chunk)
    assert own.separable
    for text in random_texts(" \n\tabthe ▁é漢😀<s></s>.  ", 1500, 40):
        assert own.count(text) == len(library.encode(text)), text


def test_token_counts_of_odd_rows(spark, odd_docs, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in count_tokens(spark, odd_docs, path).collect():
        tokens = len(library.encode(row.text or ""))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((row.text or "").encode()), tokens, tokens > 4096)


@pytest.fixture(scope="module")
def bpe(tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return path, tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def test_codec_agrees_with_tiktoken(bpe):
    path, library = bpe
    codec = Codec(path)
    for text in random_texts(" \n\t\r\x1c\x85\xa0 　²①Ⅷ'sdTthe ▁é漢😀<|endoftext|>.12'll're", 5000, 30):
        ids = codec.encode(text).tolist()
        assert ids == library.encode_ordinary(text), text
        assert codec.decode(ids) == text.encode()
        for (start, end), token in zip(codec.offsets(ids), ids):
            assert codec.token_bytes[token] in text[start:end].encode()


def test_encoding_round_trip_of_odd_rows(spark, odd_docs, bpe):
    path, library = bpe
    encoded = decode(spark, encode(spark, odd_docs, path), path)
    for row in encoded.collect():
        assert row.token_ids == library.encode_ordinary(row.text or "") and row.n_tokens == len(row.token_ids)
        assert bytes(row.decoded) == (row.text or "").encode()
    for row in round_trip_digests(spark, odd_docs, path).collect():
        assert row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()


def test_encoding_gives_offsets_on_request(spark, odd_docs, bpe):
    path, library = bpe
    assert "offsets" not in encode(spark, odd_docs, path).columns
    for row in encode(spark, odd_docs, path, offsets=True).collect():
        text = row.text or ""
        assert row.token_ids == library.encode_ordinary(text) and len(row.offsets) == row.n_tokens
        assert all(library.decode_single_token_bytes(i) in text[a:b].encode() for i, (a, b) in zip(row.token_ids, row.offsets))
        assert not text or (row.offsets[0].start, row.offsets[-1].end) == (0, len(text))


def test_licenses_are_found_however_they_are_wrapped_and_spelt(spark):
    import textwrap

    mit = "MIT Licence\n\nCopyright © 2019 Some Body\n\n" + textwrap.fill(" ".join(MIT.split()), 50).replace('"', "“")
    bsd = "Copyright (c) 2001, X\nAll rights reserved.\n" + textwrap.fill(" ".join((BSD_3 + BSD_WARRANTY).split()), 61)
    notice = "Some prose.\nreleased under the MIT licence\nLicensed under CC BY-NC 4.0."
    rows = [(1, mit), (1, mit), (2, bsd), (3, notice), (4, None), (5, ""), (None, mit + " and more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS license")
    found = {row.doc_id: (row.license, row.notices) for row in find_licenses(docs, known_digests(spark)).collect()}
    assert found == {
        1: ("MIT", []),
        2: ("BSD-3-Clause", []),
        3: (None, ["CC-BY-NC-4.0", "MIT"]),
        4: (None, []),
        5: (None, []),
        None: (None, []),
    }
    assert find_licenses(docs.limit(0), known_digests(spark)).count() == 0


def test_whole_texts_of_long_licenses_are_found(spark):
    expected = {
        "Apache-2.0", "Artistic-1.0-Perl", "BSD-3-Clause", "CC0-1.0", "GFDL-1.2-only", "GFDL-1.3-only", "GPL-1.0-only", "GPL-2.0-only",
        "GPL-3.0-only", "LGPL-2.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-1.1", "MPL-2.0",
    }
    folder = os.path.join(os.path.dirname(licenses.__file__), "license_files")
    texts = {}
    for name in expected:
        with open(os.path.join(folder, f"{name}.txt"), encoding="utf-8") as file:
            texts[name] = file.read()
    texts["Apache-2.0"] = texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2019 Some Body")
    old = texts["GPL-2.0-only"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA  02111-1307")
    old = old.replace("GNU Lesser General", "GNU Library General")
    rows = [(name, "\r\n".join(f" * {line}" for line in text.split("\n"))) for name, text in texts.items()]
    rows += [("old GPL-2.0-only", old), ("bare Apache-2.0", texts["Apache-2.0"].split("   APPENDIX")[0]), ("part", texts["MPL-2.0"][:9000])]
    found = find_licenses(spark.createDataFrame(rows, "doc_id string, text string"), known_digests(spark)).collect()
    assert {row.doc_id: row.license for row in found} == {name: name.split()[-1] for name, _ in rows[:-1]} | {"part": None}
