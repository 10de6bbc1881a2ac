import math


def norm(value, digits=6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    return value


def rows_of(df, digits=6):
    return sorted((tuple(norm(v, digits) for v in r) for r in df.collect()), key=repr)


def duck_rows(con, sql, digits=6):
    return sorted((tuple(norm(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=repr)
