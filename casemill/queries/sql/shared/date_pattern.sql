'^(\d\d/\d\d/\d{4}) (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]$'
