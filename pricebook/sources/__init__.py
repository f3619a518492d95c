"""Readers: the file listing of a drop folder, price files of every format,
the dimension files and the stored price table."""
