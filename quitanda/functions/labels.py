"""Display names for the dashboard."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit

# Brazil's 27 federative units: two-letter code and official name.
STATE_NAMES = {
    "AC": "Acre",
    "AL": "Alagoas",
    "AM": "Amazonas",
    "AP": "Amapá",
    "BA": "Bahia",
    "CE": "Ceará",
    "DF": "Distrito Federal",
    "ES": "Espírito Santo",
    "GO": "Goiás",
    "MA": "Maranhão",
    "MG": "Minas Gerais",
    "MS": "Mato Grosso do Sul",
    "MT": "Mato Grosso",
    "PA": "Pará",
    "PB": "Paraíba",
    "PE": "Pernambuco",
    "PI": "Piauí",
    "PR": "Paraná",
    "RJ": "Rio de Janeiro",
    "RN": "Rio Grande do Norte",
    "RO": "Rondônia",
    "RR": "Roraima",
    "RS": "Rio Grande do Sul",
    "SC": "Santa Catarina",
    "SE": "Sergipe",
    "SP": "São Paulo",
    "TO": "Tocantins",
}


def state_name(code: str) -> Column:
    """Map an exact state code to its official name. Other values pass through unchanged."""
    cases = " ".join(
        f"WHEN '{state_code}' THEN '{name}'" for state_code, name in STATE_NAMES.items()
    )
    return expr(f"CASE {code} {cases} ELSE {code} END")


def state_label(code: str) -> Column:
    """Format a state as its code and name, for example ``BA - Bahia``."""
    return concat(code, lit(" - "), state_name(code))


def product_label(product_id: str, category: str) -> Column:
    """Format a product id with its category, truncating the id to fit a chart axis."""
    return expr(f"concat(left({product_id}, 16), '... (', {category}, ')')")
