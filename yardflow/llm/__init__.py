"""Text corpus and embedding preprocessing for language model training.

Document tables have the columns `doc_id` and `text`; vector tables have `vec_id` and
`embedding`. Other columns never affect results. Operators that add columns to their input
overwrite existing columns with the same names.
"""
