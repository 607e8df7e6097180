"""Account numbers are found whatever follows them."""

from __future__ import annotations

import pytest

from geomarts.llm.pii import redact


@pytest.mark.parametrize("after", ["", " BIC COBADEFFXXX", " 2024", " 150 EUR", " Bank", ", please"])
def test_account_number_ends_where_its_country_says(after):
    # Published sample numbers, not real accounts.
    assert redact(f"pay to DE89 3704 0044 0532 0130 00{after}") == f"pay to [IBAN]{after}"
    assert redact(f"NR12 GB82 WEST 1234 5698 7654 32 DE89370400440532013000{after}") == f"NR12 [IBAN] [IBAN]{after}"
