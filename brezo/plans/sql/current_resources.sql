SELECT tenant, id, name, categoryId, providerId, promotion, created FROM current_resource
