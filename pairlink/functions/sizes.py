"""Estimates of in-memory row size, which can be 1000x the compressed size on disk."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_size,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
    unwrap_udt,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
    UserDefinedType,
)

_SLOT_BYTES = 8


def decoded_bytes(schema: StructType) -> Column:
    """Estimate each row's size: string and binary bytes, plus 8 bytes per value at any depth."""
    return _size(struct("*"), schema)


def _size(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType() | BinaryType():
            sizes = [octet_length(value)]
        case StructType():
            sizes = [_size(value[field.name], field.dataType) for field in data_type]
        case UserDefinedType():
            sizes = [_size(unwrap_udt(value), data_type.sqlType())]
        case MapType(keyType=key_type, valueType=value_type):
            arrays = (map_keys(value), key_type), (map_values(value), value_type)
            sizes = [
                _size(array, ArrayType(element_type)) for array, element_type in arrays
            ]
        case ArrayType(elementType=NumericType()):
            sizes = [array_size(value).cast("bigint") * _SLOT_BYTES]
        case ArrayType(elementType=element_type):
            zero = lit(0).cast("bigint")
            sizes = [
                aggregate(value, zero, lambda acc, x: acc + _size(x, element_type))
            ]
        case _:
            sizes = []
    return sum(map(zeroifnull, sizes), lit(_SLOT_BYTES).cast("bigint"))
