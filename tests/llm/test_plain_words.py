"""Words, addresses and program code behind a credential keyword are no secrets. All values are made up for the test."""

from __future__ import annotations

import pytest

from ballotlake.llm import secrets

WORDS = """understanding responsibility internationalisation communication administration professional environmental
establishment independently characteristics recommendation organisation representative transportation circumstances
extraordinary mathematics philosophical photographer neighbourhood straightforward sophisticated entertainment
manufacturing investigation comprehensive approximately consideration demonstration discrimination effectiveness
electricity enthusiastic experimental fundamental generation government headquarters identification imagination
immediately implementation improvement increasingly infrastructure institution intellectual interesting interpretation
introduction legislation maintenance measurement nevertheless observation occasionally opportunity participation
particularly performance perspective possibility presentation preservation probability productivity psychological
qualification registration relationship restaurant revolutionary satisfaction significance specification statistical
strengthening subsequently successfully surrounding temperature temporarily theoretical traditional transformation
unbelievable underground unemployment unfortunately unnecessary vocabulary vulnerability waterproof widespread
Geschwindigkeit Verantwortung Unterstützung Wissenschaft Gesellschaft Entwicklung Möglichkeit Bevölkerung Veranstaltung
Zusammenarbeit Freundschaft Landwirtschaft Bundesregierung Untersuchung Entscheidung développement gouvernement
connaissance établissement environnement responsabilité appartement administratif particulièrement conocimiento
desarrollo información investigación universidad oportunidad importante diferentes construcción administración""".split()
CODE = ["http://example.com/page", "https://docs.example.org/en/latest/index.html", "request.form.get(", "self.settings.token_name", "os.environ[", "config->readValue(", "read-only", "application/json"]


@pytest.mark.parametrize("keyword", ["secret: ", "token: ", "password = ", "auth: "])
def test_plain_values_are_not_redacted(keyword):
    texts = [f"The {keyword}{value} and more." for value in WORDS + CODE]
    assert [t for t in texts if secrets.redacted(t) != t] == []


def test_hard_parts_of_addresses_are_found():
    assert secrets.is_hard("https://example.org/reset?key=8f7KqLz93nQw") and secrets.is_hard("xkqzvbpwfjtr")
    assert not secrets.is_hard("a" * 100) and secrets.is_hard("xK9#vLq2" + "-" * 200)
