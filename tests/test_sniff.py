"""Encoding, delimiter and header detection from a bounded sample."""

import pytest

from tabulon.operators.sniff import sniff_bytes


@pytest.mark.parametrize("d", [",", ";", "\t", "|"])
def test_each_delimiter(d):
    text = d.join(["a", "b", "c"]) + "\n" + d.join(["1", "2", "3"]) + "\n"
    enc, bom, delim, header = sniff_bytes(text.encode(), whole=True)
    assert (enc, bom, delim, header) == ("UTF-8", False, d, ["a", "b", "c"])


def test_one_column_falls_back_to_semicolon():
    assert sniff_bytes(b"only\n1\n2\n", whole=True)[2:] == (";", ["only"])


def test_bom_removed_from_header():
    enc, bom, delim, header = sniff_bytes(b"\xef\xbb\xbfA;B\r\n1;2\r\n", whole=True)
    assert (enc, bom, delim, header) == ("UTF-8", True, ";", ["A", "B"])


def test_latin1():
    enc, _, delim, header = sniff_bytes("região;valor\nSão Paulo;1\n".encode("latin-1"), whole=True)
    assert enc == "ISO-8859-1" and header == ["região", "valor"]


def test_cut_character_does_not_make_latin1():
    body = ("a,b\n" + "x" * 20 + ",é\n").encode()
    cut = body[: len(body) - 2]  # ends in the middle of the two-byte é
    assert sniff_bytes(cut, whole=False)[0] == "UTF-8"


def test_quoted_header_and_majority_vote():
    text = '"a,1";b;c\n1;2;3\n4;5;6\n7,8\n'
    assert sniff_bytes(text.encode(), whole=True)[2:] == (";", ["a,1", "b", "c"])


def test_decimal_commas_prefer_semicolon():
    text = "x;y\n1,5;2,5\n3,5;4\n"
    assert sniff_bytes(text.encode(), whole=True)[2] == ";"


def test_zero_bytes():
    assert sniff_bytes(b"", whole=True) == ("UTF-8", False, ";", None)
