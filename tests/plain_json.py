"""Pure-Python reference implementation of the JSON parsing and type coercion rules."""

import json

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)


def load_object(text: str) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def conform_to_type(value: object, data_type: DataType) -> object:
    match data_type, value:
        case StructType(), dict():
            return {
                field.name: conform_to_type(value.get(field.name), field.dataType)
                for field in data_type
            }
        case ArrayType(), list():
            return [
                conform_to_type(element, data_type.elementType) for element in value
            ]
        case StringType(), str() | None:
            return value
        case StringType(), _:
            return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        case _, bool():
            return None
        case DoubleType(), int() | float():
            return float(value)
        case LongType(), int() if -(2**63) <= value < 2**63:
            return value
        case IntegerType(), int() if -(2**31) <= value < 2**31:
            return value
    return None
