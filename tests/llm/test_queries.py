"""The corpus queries on whole tables against plain versions of what they return."""

import hashlib
import os
import re
from base64 import b32encode
from collections import Counter

import pytest

from vaultweave.llm import queries
from vaultweave.llm.tables import read


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in read(spark, folder, "documents").select("doc_id", "text").collect()}


def digest(spans):
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def luhn(digits):
    doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}


def test_personal_data_of_documents(spark, folder):
    found = {r.doc_id: r for r in queries.personal_data_spans(spark, folder).collect()}
    for doc, text in texts(spark, folder).items():
        spans = [(k, m.start(), m.end()) for k, (pattern, valid) in PERSONAL.items() for m in re.finditer(pattern, text) if valid(m[0])]
        row, counts = found.pop(doc), Counter(k for k, *_ in spans)
        assert (row.base_sha256, row.n_email, row.n_ip, row.n_card, row.n_phone) == (digest(spans), *(counts[k] for k in PERSONAL))
    assert not found


SECRETS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


def test_secrets_of_documents(spark, folder):
    found = {r.doc_id: r for r in queries.secret_spans(spark, folder).collect()}
    for doc, text in texts(spark, folder).items():
        spans = [(k, m.start(), m.end()) for k, (pattern, valid) in SECRETS.items() for m in re.finditer(pattern, text) if valid(m)]
        row, counts = found.pop(doc), Counter(k for k, *_ in spans)
        spans.sort(key=lambda s: s[1])        # sorting keeps the order of kinds
        assert (row.base_sha256, row.n_assign, row.n_access, row.n_hex) == (digest(spans), *(counts[k] for k in SECRETS))
    assert not found


def test_quality_counts_of_documents(spark, folder):
    found = {r.doc_id: r for r in queries.judged_documents(spark, folder).collect()}
    for doc, text in texts(spark, folder).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[n:n + 5]) for n in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {n + k for n, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        row = found.pop(doc)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and row.kept)
    assert not found


def test_archives_of_pages(spark, folder):
    payloads = {r.page_id: (r.html or "").encode() for r in read(spark, folder, "pages").collect()}
    first = {}
    for page in sorted(payloads):
        first.setdefault(payloads[page], page)
    expected = {(page, len(own), b32encode(hashlib.sha1(own).digest()).decode(), *(("response", None) if first[own] == page else ("revisit", first[own])))
                for page, own in payloads.items()}
    rows = [tuple(r) for r in queries.archived_pages(spark, folder).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


# ---- long lists of matches; all values are made up
