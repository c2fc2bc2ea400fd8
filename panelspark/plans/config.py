"""The investor study's fixed configuration: code lists, labels and holdings.

These values define the study's groups and must stay exactly as written; the
regional table, the state-to-region table, the occupation rules and the model
catalogue are read from their own input tables instead.
"""

from __future__ import annotations

import datetime as _dt

from panelspark.sources.tables import BALANCE_COLUMNS

ENTITY = "cliente"
PERIOD = "anomes"

# Holdings: foreign investments, complex products, and all products.
FOREIGN_HOLDINGS = [
    "INVEST_EXT_RENDA_VARIAVEL",
    "INVEST_NO_EXTERIOR",
    "INVEST_EXTERIOR",
    "INVEST_EXT_RENDA_FIXA",
]
COMPLEX_HOLDINGS = ["MULTIMERCADOS", "RENDA_VARIAVEL", "INVEST_ALTERNATIVOS"] + FOREIGN_HOLDINGS
FIXED_INCOME_HOLDINGS = ["RENDA_FIXA_POS_CDI", "RENDA_FIXA_PRE", "RENDA_FIXA_INFLACAO"]
ALL_HOLDINGS = FIXED_INCOME_HOLDINGS + COMPLEX_HOLDINGS
assert sorted(ALL_HOLDINGS) == sorted(BALANCE_COLUMNS)

# Date ages are measured from in the marts and the analysis preset.
AGE_AS_OF = _dt.date(2025, 1, 1)

# Label of a state code that matches no region.
UNKNOWN_REGION = "Não Identificada"

# Income bands: [0, 20000) and [20000, inf).
INCOME_EDGES = [0.0, 20000.0, float("inf")]
INCOME_BANDS = ["Até 20k", "Acima de 20k"]
HIGH_INCOME_THRESHOLD = 20000.0

# Marital status codes (EST_CIVIL) -> group; anything else nao_informado.
MARITAL_GROUPS = {
    1: "solteiro",
    2: "casado", 3: "casado", 4: "casado", 8: "casado", 9: "casado", 11: "casado", 12: "casado",
    5: "viuvo",
    6: "separado", 7: "separado",
}
MARITAL_DEFAULT = "nao_informado"

# Education codes (ESCOLAR) -> level; anything else nao_informado.
EDUCATION_GROUPS = {
    0: "missing",
    1: "baixa", 2: "baixa",
    3: "media", 4: "media", 9: "media",
    5: "alta", 6: "alta", 7: "alta", 8: "alta",
}
EDUCATION_DEFAULT = "nao_informado"

# Risk profile codes (CD_PRFL_API) -> group; 0, 5 and null are "no answer";
# any other code has no group.
PROFILE_GROUPS = {1: "conservador", 2: "moderado", 3: "arrojado", 4: "agressivo", 0: "nao_resp", 5: "nao_resp"}
PROFILE_NO_ANSWER = "nao_resp"

# Dashboard labels of the same profiles.
PROFILE_LABELS = {1: "Conservador", 2: "Moderado", 3: "Arrojado", 4: "Agressivo",
                  0: "Não Respondeu", 5: "Não Respondeu"}
PROFILE_LABEL_NO_ANSWER = "Não Respondeu"

# Occupation text that matches no rule.
OTHER_OCCUPATION = "Outros"

# Dashboard labels of the complex-asset flag.
COMPLEX_LABELS = {0: "Apenas Ativos Simples", 1: "Possui Ativos Complexos"}

# Account type that marks the "investor style" portfolio.
INVESTOR_STYLE = "ESTILO INVESTIDOR"

# Region codes and their indicator columns in the analysis panel (Sudeste,
# code 3, is the base region).
REGION_FLAGS = {1: "regiao_norte", 2: "regiao_nordeste", 4: "regiao_sul", 5: "regiao_centro_oeste"}

# Regional covariates and their log names.
REGIONAL_LOGS = {
    "ln_renda": "renda_regional",
    "ln_ESC": "escolaridade_regiao",
    "ln_IDH": "idh_regional",
    "ln_PIB": "pib_percapita_regional",
}
LOG_VARIABLES = ["ln_diver", "ln_renda", "ln_ESC", "ln_IDH", "ln_PIB"]

# Offset inside the log of the diversification share.
DIVER_LOG_OFFSET = 0.01

# Winsorising: 1% in each tail.
WINSOR_LIMIT = 0.01

# Region-years with fewer valid rows than this get no skewness.
SKEW_MIN_ROWS = 30
# Only years after this one feed the skewness fill.
SKEW_FILL_AFTER_YEAR = 2021

# Outcome of every catalogue model.
OUTCOME = "ln_diver_w"

# Variables of the descriptive table, correlation matrix and box plots.
DESCRIBE_VARIABLES = [
    "diver", "ln_diver_w", "ln_renda_w", "ln_ESC_w", "ln_IDH_w", "idade_int", "sexo_dummy",
    "complex", "skew_proxy", "perfil_conservador", "perfil_moderado", "perfil_arrojado",
]
CORRELATION_VARIABLES = [
    "ln_diver_w", "ln_renda_w", "ln_ESC_w", "ln_IDH_w", "ln_PIB_w", "idade_int", "sexo_dummy", "skew_proxy",
]

# Models of the analysis preset, in report order.
ANALYSIS_MODELS = ["pooled", "fe", "re", "h1", "h2", "h3"]
