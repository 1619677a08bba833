-- The CRC-32 of `doc_id` as text. 3988292384 is its polynomial, and 4294967295 is 32 set bits.
xor(4294967295, list_reduce(
    [ascii(digit)::BIGINT FOR digit IN string_split(doc_id::TEXT, '')],
    lambda crc, byte: list_reduce(
        range(8), lambda bits, step: xor(bits >> 1, (bits & 1) * 3988292384), xor(crc, byte)
    ),
    4294967295
))
