"""Texts made up for the tests, odd ones included."""

import pytest

from made_texts import prose


@pytest.fixture(scope="session")
def odd_texts():
    return [None, "", "   ", "\n\t\x0b\x0c\r", "one", "Zwei Wörter", "\U0001f600 á 中文  x", "a b a b a b a b",
            "same line\nsame line\n\nsame line \n", prose(1, 80), prose(1, 80), prose(2, 60), prose(3, 5000),
            "x" * 60000, "a " * 3000, " lead and trail ", "tab\tand\nbreak  double", prose(4, 300).upper()]
