-- An expression: both address lines as one, without outer white space.
nullif(regexp_replace(concat(address_line1, ' ', address_line2), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+\z', '', 'g'), '')
