"""State names and their two-letter codes."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_json,
    lit,
    regexp_replace,
    translate,
    trim,
    try_element_at,
    upper,
)

# Brazil's 27 federative units and their official abbreviations.
STATE_CODES = {
    "Acre": "AC",
    "Alagoas": "AL",
    "Amapá": "AP",
    "Amazonas": "AM",
    "Bahia": "BA",
    "Ceará": "CE",
    "Distrito Federal": "DF",
    "Espírito Santo": "ES",
    "Goiás": "GO",
    "Maranhão": "MA",
    "Mato Grosso": "MT",
    "Mato Grosso do Sul": "MS",
    "Minas Gerais": "MG",
    "Pará": "PA",
    "Paraíba": "PB",
    "Paraná": "PR",
    "Pernambuco": "PE",
    "Piauí": "PI",
    "Rio de Janeiro": "RJ",
    "Rio Grande do Norte": "RN",
    "Rio Grande do Sul": "RS",
    "Rondônia": "RO",
    "Roraima": "RR",
    "Santa Catarina": "SC",
    "São Paulo": "SP",
    "Sergipe": "SE",
    "Tocantins": "TO",
}


def map_lookup(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``text`` in a small static mapping without a join. Returns null if there is no exact match."""
    map_literal = from_json(lit(json.dumps(dict(mapping))), "map<string,string>")
    return try_element_at(map_literal, text)


def fold(text: Column) -> Column:
    """Normalize ``text`` by trimming spaces, stripping accents and converting to uppercase."""
    accented, unaccented = _build_accent_translation()
    return upper(
        regexp_replace(translate(trim(text), accented, unaccented), r"\p{M}", "")
    )


def probable_state(text: Column, states: Mapping[str, str] = STATE_CODES) -> Column:
    """Return the code of the state whose name or code matches ``text`` after both are normalized."""
    code_lookup = {code: code for code in states.values()}
    code_lookup.update(
        {_strip_accents(name.strip(" ")).upper(): code for name, code in states.items()}
    )
    return map_lookup(fold(text), code_lookup)


def _strip_accents(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Build ``translate`` arguments mapping accented characters to their ASCII base; Spark has no NFD function."""
    base_chars = {char: _strip_accents(char) for char in map(chr, range(0x80, 0x2300))}
    translation = {
        char: base
        for char, base in base_chars.items()
        if len(base) == 1 and base.isascii()
    }
    return "".join(translation), "".join(translation.values())
