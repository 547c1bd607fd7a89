"""Comparison helpers for tests."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.strftime("%Y-%m-%d %H:%M:%S") if (v.hour or v.minute or v.second) else v.strftime("%Y-%m-%d")
    if hasattr(v, "isoformat") and not isinstance(v, str):
        text = v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
        return text[:19]
    if hasattr(v, "tolist") and not isinstance(v, (int, float, str)):
        listed = v.tolist()
        return [_norm(x) for x in listed] if isinstance(listed, list) else _norm(listed)
    if isinstance(v, float) and v == int(v) and abs(v) < 1e15:
        return float(v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, duck_df: pd.DataFrame, rel: float = 1e-12) -> None:
    got = spark_df.toPandas()
    cols = list(got.columns)
    a, b = rows_of(got, cols), rows_of(duck_df, cols)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=rel), (c, ra, rb)
            else:
                assert str(x) == str(y), (c, ra, rb)


CATALOG_SCHEMA = "station_id string, codigo_ibge bigint, municipio string, lat double, lon double"


def station_file(code: str | None, temps: dict[str, int]) -> bytes:
    """A made-up station file with one hourly row for each date."""
    lines = ["REGIAO:;S", "UF:;RS", "ESTACAO:;TESTE", f"CODIGO (WMO):;{code}" if code else "SITUACAO:;Operante", "LATITUDE:;-31",
             "LONGITUDE:;-52", "ALTITUDE:;10", "FUNDACAO:;2020",
             "Data;Hora;PRECIPITAÇÃO;PRESSAO ATMOSFERICA;RADIACAO;TEMPERATURA DO AR;MÁXIMA;MÍNIMA;UMIDADE RELATIVA;VENTO, VELOCIDADE;"]
    lines += [f"{day};0000;0,2;1010;;{t};{t};{t};80;2;" for day, t in temps.items()]
    return ("\n".join(lines) + "\n").encode("latin-1")
