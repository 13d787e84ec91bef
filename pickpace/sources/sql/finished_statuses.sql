-- The statuses in which the warehouse's work on a consignment is done.
SELECT unnest([
    'PACKED', 'SHIPPED', 'READY_FOR_PICKUP', 'PICKUP_COMPLETE', 'RETURNED_TO_FLOOR', 'PARTIALLY_PICKED_UP'
]) AS code
