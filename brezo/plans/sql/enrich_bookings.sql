SELECT b.eventId, b.resourceId, r.name AS resourceName, r.providerId, r.promotion,
       r.categoryId, k.categoryName, k.percent
FROM first_delivery b
JOIN current_resource r ON r.id = b.resourceId
JOIN rental_categories k ON k.categoryId = r.categoryId
