"""Rule sets for the sales table, implemented as DataFrame plans composed from the operators.

The two rule sets differ by design. The *validation* rules parse numbers strictly, tag every row
and repair values where possible. The *audit* rules parse numbers leniently, report violations and
drop rows that don't qualify for the clean table.
"""
