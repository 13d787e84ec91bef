-- Lines whose units are not assigned exactly once, or of which more was found than assigned.
-- uses: line_allocations
SELECT oren_pk, ord_pk,
    ['under_assigned', 'over_picked', 'over_assigned'][2 + sign(units_assigned - units_ordered)] AS problem,
    units_ordered, units_assigned, units_completed, consignments
FROM line_allocations
WHERE units_assigned != units_ordered OR units_completed > units_assigned
